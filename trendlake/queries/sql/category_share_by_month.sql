WITH counts AS (
    SELECT country, date_trunc('month', trending_date)::DATE AS month_start, category_id,
           count(*) AS row_count
    FROM trending_staged
    GROUP BY ALL
), shares AS (
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY country, month_start) AS share
    FROM counts
)
SELECT *,
       (SELECT sum(if(p.category_id IS NOT DISTINCT FROM s.category_id, p.share, 0))
        FROM shares p
        WHERE p.country IS NOT DISTINCT FROM s.country
          AND p.month_start = s.month_start - INTERVAL 1 MONTH) AS previous_share,
       (rank() OVER (PARTITION BY country, month_start ORDER BY row_count DESC))::INT AS share_rank
FROM shares s
