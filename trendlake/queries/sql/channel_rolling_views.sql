SELECT *,
       (sum(day_views) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS views_7d,
       (sum(day_views) OVER (w RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS views_28d,
       (sum(day_views) OVER w)::BIGINT AS views_to_date
FROM (
    SELECT channel_title, trending_date, count(*) AS day_rows,
           sum(coalesce(views, 0))::BIGINT AS day_views
    FROM trending_staged
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY channel_title ORDER BY trending_date)
