SELECT column_name, raw_text AS token, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count
FROM ${raw_cells}
WHERE as_text IS NULL
GROUP BY ALL
