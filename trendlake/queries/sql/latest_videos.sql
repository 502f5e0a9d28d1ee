WITH candidates AS (
    SELECT country, video_id, trending_date, title, views, false AS incoming FROM trending_staged
    UNION ALL
    SELECT country, video_id, trending_date, title, views, true FROM ${cleaned_records}
)
SELECT country, video_id, trending_date, title, views,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER (PARTITION BY country, video_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, video_id
    ORDER BY trending_date DESC, incoming DESC, views DESC NULLS LAST, title)
