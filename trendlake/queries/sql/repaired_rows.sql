WITH respelt AS (
    SELECT DISTINCT * EXCLUDE (record_no, landed_at),
           '[\t-\r\x1c-\x1f\x85\pZ]+' AS space,
           if(trending_date IS NULL, 'bad_trending_date', 'bad_publish_time') AS reason,
           coalesce(trending_date, CASE
               WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                AND date_text[:4] BETWEEN '1969' AND '2068'
               THEN try_cast(date_text AS DATE) END) AS new_date,
           coalesce(publish_time, CASE
               WHEN regexp_full_match(time_text, '[A-Z][a-z]{2} \d\d? \d{4}')
                AND time_text[-4:] BETWEEN '1678' AND '2261'
               THEN timezone('UTC', try_strptime(time_text, '%b %d %Y')) END) AS new_time
    FROM ${typed_records}
    WHERE video_id IS NOT NULL AND title IS NOT NULL
      AND (trending_date IS NULL OR publish_time IS NULL)
)
SELECT video_id, new_date AS trending_date,
       regexp_replace(title, '^' || space || '|' || space || '$', '', 'g') AS title,
       channel_title, category_id, new_time AS publish_time, tags, views, likes, dislikes,
       comment_count,
       regexp_replace(coalesce(description, ''), '^' || space || '|' || space || '$', '', 'g')
           AS description,
       source_file, country, reason
FROM respelt
WHERE new_date IS NOT NULL AND new_time IS NOT NULL
