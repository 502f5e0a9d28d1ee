WITH rates AS (
    SELECT category_id, video_id, views,
           (likes::HUGEINT + dislikes + comment_count)::DOUBLE / views * 100 AS engagement_rate
    FROM trending_staged
    WHERE views > 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY category_id, video_id
        ORDER BY trending_date DESC, views DESC, engagement_rate DESC)
), quartiles AS (
    SELECT category_id,
           list(engagement_rate ORDER BY engagement_rate)[ceil(count(*) / 4)::INT] AS q1,
           list(engagement_rate ORDER BY engagement_rate)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM rates
    GROUP BY category_id
)
SELECT rates.*, q1, q3
FROM rates JOIN quartiles ON rates.category_id IS NOT DISTINCT FROM quartiles.category_id
WHERE engagement_rate - q3 > 1.5 * (q3 - q1)
