SELECT video_id, title, channel_title, views,
       (likes::HUGEINT + dislikes + comment_count)::DOUBLE / nullif(views, 0) * 100
           AS engagement_rate
FROM trending_staged
ORDER BY engagement_rate DESC NULLS LAST, video_id, title, channel_title, views
LIMIT 1000
