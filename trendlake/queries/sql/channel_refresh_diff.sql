SELECT coalesce(a.channel_title, b.channel_title) AS channel_title,
       CASE WHEN a.total_videos IS NULL THEN 'added' WHEN b.total_videos IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.total_videos AS old_videos, b.total_videos AS new_videos,
       a.total_views AS old_views, b.total_views AS new_views
FROM ${channel_statistics} a
FULL JOIN ${channel_statistics_after_delivery} b
       ON a.channel_title IS NOT DISTINCT FROM b.channel_title
WHERE a.total_videos IS DISTINCT FROM b.total_videos
   OR a.total_views IS DISTINCT FROM b.total_views
