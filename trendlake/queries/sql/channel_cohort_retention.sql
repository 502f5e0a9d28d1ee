WITH active AS (
    SELECT DISTINCT channel_title, date_trunc('month', trending_date)::DATE AS month_start
    FROM trending_staged
    WHERE channel_title IS NOT NULL
), cohorts AS (
    SELECT channel_title, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM active
    GROUP BY channel_title
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_later,
       count(*) AS active_channels, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (channel_title)
GROUP BY cohort_month, months_later, cohort_size
