SELECT country, date_trunc('week', trending_date)::DATE AS week_start,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       (sum(views) FILTER (NOT late))::BIGINT AS on_time_views
FROM (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE - trending_date > 14 AS late
    FROM ${typed_records}
    WHERE trending_date IS NOT NULL
)
GROUP BY ALL
