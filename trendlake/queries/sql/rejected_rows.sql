SELECT raw.* EXCLUDE (record_no),
       CASE WHEN typed.video_id IS NULL THEN 'missing_video_id'
            WHEN typed.title IS NULL THEN 'missing_title'
            WHEN typed.trending_date IS NULL THEN 'bad_trending_date'
            WHEN typed.publish_time IS NULL THEN 'bad_publish_time' END AS reason
FROM (SELECT row_number() OVER (ORDER BY r) AS record_no, r.* FROM trending_raw r) raw
JOIN ${typed_records} typed USING (record_no)
WHERE reason IS NOT NULL
