SELECT country, date_trunc('month', trending_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels
FROM trending_staged
WHERE country IS NOT NULL
GROUP BY CUBE (country, month_start)
HAVING count(*) > 0
