WITH added AS (
    SELECT country, video_id, trending_date, max(views) AS views
    FROM ${cleaned_records} c
    WHERE NOT EXISTS (
        FROM trending_staged s
        WHERE s.country IS NOT DISTINCT FROM c.country AND s.video_id = c.video_id
          AND s.trending_date = c.trending_date)
    GROUP BY ALL
), history AS (
    SELECT trending_date, views, false AS is_new FROM trending_staged
    UNION ALL
    SELECT trending_date, views, true FROM added
)
SELECT year(trending_date)::INT AS year, month(trending_date)::INT AS month,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) AS trending_count, avg(views) AS avg_views
FROM history
GROUP BY ALL
