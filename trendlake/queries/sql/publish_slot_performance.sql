SELECT isodow(published)::INT AS publish_weekday, hour(published)::INT AS publish_hour,
       count(*) AS videos, avg(peak) AS avg_peak_views, avg(days) AS avg_days_trending
FROM (
    SELECT make_timestamp(epoch_us(min(publish_time))) AS published, max(views) AS peak,
           count(DISTINCT trending_date) AS days
    FROM trending_staged
    GROUP BY video_id
)
GROUP BY ALL
