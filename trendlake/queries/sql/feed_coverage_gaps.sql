WITH span AS (
    SELECT generate_series(min(trending_date), max(trending_date), INTERVAL 1 DAY) AS days
    FROM trending_staged
), missing AS (
    SELECT country, unnest((FROM span))::DATE AS day
    FROM (SELECT DISTINCT country FROM trending_staged WHERE country IS NOT NULL)
    EXCEPT
    SELECT country, trending_date FROM trending_staged
)
SELECT country, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY country ORDER BY day))::INT AS run
      FROM missing)
GROUP BY country, run
