WITH days AS (
    SELECT country, trending_date, count(DISTINCT video_id) AS videos
    FROM trending_staged
    GROUP BY ALL
), compared AS (
    SELECT *, median(videos) OVER (PARTITION BY country ORDER BY trending_date
                                   ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_videos
    FROM days
)
SELECT *, CASE WHEN videos * 2 < usual_videos THEN 'low'
               WHEN videos > usual_videos * 2 THEN 'high'
               WHEN usual_videos IS NOT NULL THEN 'usual' END AS volume
FROM compared
