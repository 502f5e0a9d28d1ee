SELECT DISTINCT country, video_id, trending_date,
       (SELECT bool_or(n.video_id = p.video_id) FROM trending_staged n
        WHERE n.country = p.country AND n.trending_date = p.trending_date + 1) AS stayed
FROM trending_staged p WHERE country IS NOT NULL AND trending_date >= '2024-02-01'
