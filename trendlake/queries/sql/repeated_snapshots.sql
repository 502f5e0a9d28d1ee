SELECT country, video_id, trending_date, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count,
       count(DISTINCT [views, likes, dislikes, comment_count]) AS versions,
       max(views) AS max_views, (sum(views) - max(views))::BIGINT AS surplus_views
FROM trending_staged
GROUP BY ALL
HAVING count(*) >= 2
