SELECT country, video_id, trending_date, max(views) AS views
FROM trending_staged
GROUP BY ALL
