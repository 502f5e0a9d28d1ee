SELECT year, month, trending_count
FROM ${trending_patterns}
ORDER BY year, month
