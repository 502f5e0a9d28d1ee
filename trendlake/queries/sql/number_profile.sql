SELECT source_file, column_name, count(as_number) AS valid_count,
       count(*) - count(as_text) AS missing_count,
       count(as_text) - count(as_number) AS invalid_count,
       min(as_number) AS min_value, max(as_number) AS max_value
FROM ${raw_cells}
WHERE column_name IN ('category_id', 'views', 'likes', 'dislikes', 'comment_count')
GROUP BY ALL
