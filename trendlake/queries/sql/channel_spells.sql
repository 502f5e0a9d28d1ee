WITH days AS (
    SELECT channel_title, trending_date, count(*) AS n, max(views) AS views,
           trending_date - lag(trending_date) OVER (PARTITION BY channel_title
                                                    ORDER BY trending_date) AS step
    FROM trending_staged
    WHERE channel_title IS NOT NULL
    GROUP BY channel_title, trending_date
), numbered AS (
    SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY channel_title ORDER BY trending_date)
              AS spell
    FROM days
)
SELECT channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date,
       sum(n)::BIGINT AS row_count, max(views) AS peak_views
FROM numbered
GROUP BY channel_title, spell
