-- One row per raw record, typed but neither filtered nor stripped.
SELECT record_no, source_file, landed_at,
       nullif(regexp_extract(source_file, '^([A-Z]{2})videos', 1), '') AS country,
       max(as_text) FILTER (column_name = 'video_id') AS video_id,
       max(as_text) FILTER (column_name = 'trending_date') AS date_text,
       max(as_date) FILTER (column_name = 'trending_date') AS trending_date,
       max(as_text) FILTER (column_name = 'title') AS title,
       max(as_text) FILTER (column_name = 'channel_title') AS channel_title,
       (max(as_number) FILTER (column_name = 'category_id'))::INT AS category_id,
       max(as_text) FILTER (column_name = 'publish_time') AS time_text,
       max(as_time) FILTER (column_name = 'publish_time') AS publish_time,
       max(as_text) FILTER (column_name = 'tags') AS tags,
       max(as_number) FILTER (column_name = 'views') AS views,
       max(as_number) FILTER (column_name = 'likes') AS likes,
       max(as_number) FILTER (column_name = 'dislikes') AS dislikes,
       max(as_number) FILTER (column_name = 'comment_count') AS comment_count,
       max(as_text) FILTER (column_name = 'description') AS description
FROM ${raw_cells}
GROUP BY record_no, source_file, landed_at
