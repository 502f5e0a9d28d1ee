SELECT channel_title, total_views
FROM ${channel_statistics}
ORDER BY total_views DESC NULLS LAST, channel_title
LIMIT 10
