WITH versions AS (
    SELECT * EXCLUDE (record_no, landed_at), count(*) AS copies
    FROM ${typed_records}
    GROUP BY ALL
), fates AS (
    SELECT source_file, copies,
           CASE WHEN video_id IS NULL OR title IS NULL THEN 'key'
                WHEN trending_date IS NULL OR publish_time IS NULL THEN 'time'
                ELSE 'staged' END AS fate
    FROM versions
)
SELECT source_file, sum(copies)::BIGINT AS rows_in, (sum(copies) - count(*))::BIGINT AS repeats,
       count(*) FILTER (fate = 'key') AS missing_key, count(*) FILTER (fate = 'time') AS bad_time,
       count(*) FILTER (fate = 'staged') AS rows_out
FROM fates
GROUP BY source_file
