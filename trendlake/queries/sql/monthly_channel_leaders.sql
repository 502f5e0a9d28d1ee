WITH totals AS (
    SELECT country, date_trunc('month', trending_date)::DATE AS month_start, channel_title,
           sum(views)::BIGINT AS total_views
    FROM trending_staged
    WHERE country IS NOT NULL AND channel_title IS NOT NULL AND views IS NOT NULL
    GROUP BY ALL
), ranks AS (
    SELECT *, (rank() OVER (PARTITION BY country, month_start ORDER BY total_views DESC))::INT
              AS channel_rank
    FROM totals
)
SELECT r.*, p.channel_rank AS previous_rank
FROM ranks r
LEFT JOIN ranks p ON p.country = r.country AND p.channel_title = r.channel_title
                 AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.channel_rank <= 10
