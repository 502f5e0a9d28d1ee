WITH totals AS (
    SELECT country, sum(views) AS total
    FROM trending_staged
    WHERE channel_title IS NOT NULL AND views > 0
    GROUP BY country, channel_title
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(total) OVER (w ROWS UNBOUNDED PRECEDING) AS reached,
           sum(total) OVER (PARTITION BY country) AS whole,
           (SELECT sum(a.total - b.total) FROM totals b
            WHERE b.country IS NOT DISTINCT FROM a.country AND b.total <= a.total) AS ahead
    FROM totals a
    WINDOW w AS (PARTITION BY country ORDER BY total DESC)
)
SELECT country, count(*) AS channels, sum(total)::BIGINT AS total_views,
       sum(total) FILTER (place <= 10) / sum(total) AS top_ten_share,
       count(*) FILTER (2 * reached < whole) + 1 AS channels_for_half,
       sum(ahead) / (count(*) * sum(total)) AS gini
FROM ranked
GROUP BY country
