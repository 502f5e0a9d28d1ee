SELECT category_id, count(*) AS video_count, avg(views) AS avg_views, avg(likes) AS avg_likes,
       avg(dislikes) AS avg_dislikes
FROM trending_staged
GROUP BY category_id
ORDER BY avg_views DESC NULLS LAST
