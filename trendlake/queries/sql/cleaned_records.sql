WITH blank AS (SELECT '[\t-\r\x1c-\x1f\x85\pZ]+' AS space)
SELECT video_id, trending_date,
       regexp_replace(title, '^' || space || '|' || space || '$', '', 'g') AS title,
       channel_title, category_id, publish_time, tags, views, likes, dislikes, comment_count,
       regexp_replace(coalesce(description, ''), '^' || space || '|' || space || '$', '', 'g')
           AS description,
       source_file, country
FROM (
    SELECT DISTINCT * EXCLUDE (record_no, landed_at), (FROM blank) AS space
    FROM ${typed_records}
)
WHERE video_id IS NOT NULL AND title IS NOT NULL
  AND trending_date IS NOT NULL AND publish_time IS NOT NULL
