WITH peaks AS (
    FROM trending_staged
    WHERE views IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, video_id ORDER BY views DESC, trending_date, title, channel_title)
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY views DESC, video_id))::INT AS place,
       video_id, title, channel_title, views AS peak_views, trending_date AS peak_date
FROM peaks
QUALIFY place <= 100
