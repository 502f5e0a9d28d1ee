SELECT 'top_videos_by_views' AS table_name, * FROM ${top_videos_by_views}
UNION ALL BY NAME
SELECT 'channel_statistics' AS table_name, * FROM ${channel_statistics}
UNION ALL BY NAME
SELECT 'category_performance' AS table_name, * FROM ${category_performance}
UNION ALL BY NAME
SELECT 'trending_patterns' AS table_name, * FROM ${trending_patterns}
UNION ALL BY NAME
SELECT 'high_engagement_videos' AS table_name, * FROM ${high_engagement_videos}
