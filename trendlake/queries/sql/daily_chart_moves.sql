WITH places AS (
    SELECT country, trending_date, video_id, views,
           (row_number() OVER (PARTITION BY country, trending_date
                               ORDER BY views DESC NULLS LAST, video_id))::INT AS place,
           min(trending_date) OVER (PARTITION BY country, video_id) AS debut
    FROM ${chart_entries}
    WHERE country IS NOT NULL
)
SELECT today.* EXCLUDE (debut), eve.place AS previous_place,
       CASE WHEN today.trending_date = today.debut THEN 'new'
            WHEN eve.place IS NULL THEN 'return'
            WHEN today.place < eve.place THEN 'up'
            WHEN today.place > eve.place THEN 'down'
            ELSE 'same' END AS movement
FROM places today
LEFT JOIN places eve ON eve.country = today.country AND eve.video_id = today.video_id
                    AND eve.trending_date = today.trending_date - 1
