SELECT grouping(country) = 1 AS all_countries, grouping(category_id) = 1 AS all_categories,
       grouping(month_start) = 1 AS all_months, country, category_id, month_start,
       count(*) AS row_count, count(DISTINCT video_id) AS distinct_videos,
       count(DISTINCT channel_title) AS distinct_channels, sum(views)::BIGINT AS total_views,
       avg(views) AS avg_views
FROM (SELECT *, date_trunc('month', trending_date)::DATE AS month_start FROM trending_staged)
GROUP BY CUBE (country, category_id, month_start)
HAVING count(*) > 0
