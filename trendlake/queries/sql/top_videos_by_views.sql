SELECT video_id, title, channel_title, views, likes, dislikes, comment_count
FROM trending_staged
ORDER BY views DESC NULLS LAST, video_id, title, channel_title, likes, dislikes, comment_count
LIMIT 1000
