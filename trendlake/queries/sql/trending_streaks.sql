WITH runs AS (
    SELECT *, trending_date
              - (row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date))::INT
              AS run
    FROM ${chart_entries}
)
SELECT country, video_id,
       (row_number() OVER (PARTITION BY country, video_id ORDER BY run))::INT AS streak_no,
       min(trending_date) AS start_date, max(trending_date) AS end_date,
       count(*)::INT AS streak_days, max(views) AS peak_views
FROM runs
GROUP BY country, video_id, run
