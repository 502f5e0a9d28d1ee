WITH points AS (
    SELECT country, video_id, trending_date, max(views) AS views
    FROM trending_staged WHERE country IS NOT NULL AND views > 0 GROUP BY ALL)
SELECT p.*, n.views AS actual_next_views
FROM points p LEFT JOIN points n
  ON (n.country, n.video_id, n.trending_date) = (p.country, p.video_id, p.trending_date + 1)
WHERE p.trending_date >= '2024-02-01'
