SELECT *, views_gained / days_since AS gain_per_day
FROM (
    SELECT *, (trending_date - lag(trending_date) OVER w)::INT AS days_since,
           views - lag(views) OVER w AS views_gained
    FROM ${chart_entries}
    WHERE views IS NOT NULL
    WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_date)
)
