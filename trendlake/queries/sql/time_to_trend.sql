WITH waits AS (
    SELECT country, category_id,
           (trending_date - make_timestamp(epoch_us(publish_time))::DATE)::INT AS wait
    FROM trending_staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, video_id ORDER BY trending_date, publish_time, category_id)
), lists AS (
    SELECT country, category_id, count(*) AS videos, count(*) FILTER (wait < 0) AS negative_waits,
           list(wait ORDER BY wait) FILTER (wait >= 0) AS days
    FROM waits
    GROUP BY ALL
)
SELECT * EXCLUDE (days), list_avg(days) AS avg_days, days[(len(days) + 1) // 2] AS median_days,
       days[(9 * len(days) + 9) // 10] AS p90_days
FROM lists
