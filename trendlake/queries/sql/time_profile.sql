SELECT column_name, raw_text,
       CASE WHEN column_name = 'trending_date' THEN as_date END AS parsed_date,
       CASE WHEN column_name = 'publish_time' THEN as_time END AS parsed_time,
       count(*) AS row_count
FROM ${raw_cells}
WHERE column_name IN ('trending_date', 'publish_time') AND raw_text IS NOT NULL
GROUP BY ALL
