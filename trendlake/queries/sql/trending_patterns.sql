SELECT year(trending_date)::INT AS year, month(trending_date)::INT AS month,
       count(*) AS trending_count, avg(views) AS avg_views
FROM trending_staged
GROUP BY ALL
ORDER BY year, month
