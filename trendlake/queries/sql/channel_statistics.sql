SELECT channel_title, count(*) AS total_videos, avg(views) AS avg_views,
       sum(views)::BIGINT AS total_views, avg(likes) AS avg_likes,
       avg(comment_count) AS avg_comments
FROM trending_staged
GROUP BY channel_title
ORDER BY total_views DESC NULLS LAST
