WITH earlier AS (SELECT source_file, count(*) AS n FROM trending_staged GROUP BY ALL),
delivered AS (SELECT DISTINCT source_file, true AS sent FROM trending_raw),
later AS (
    SELECT source_file, count(*) AS n, sum(views)::BIGINT AS total_views,
           max(trending_date) AS last_date
    FROM ${rows_after_delivery}
    GROUP BY ALL
)
SELECT source_file,
       CASE WHEN sent IS NULL THEN 'kept' WHEN earlier.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
       total_views, last_date
FROM earlier FULL JOIN delivered USING (source_file) LEFT JOIN later USING (source_file)
