SELECT category_id, avg_views, avg_likes
FROM ${category_performance}
ORDER BY avg_views DESC NULLS LAST, category_id
