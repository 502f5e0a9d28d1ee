WITH stays AS (
    SELECT country, count(DISTINCT trending_date)::INT AS chart_days, max(trending_date) AS last_day
    FROM trending_staged
    WHERE country IS NOT NULL
    GROUP BY country, video_id
), judged AS (
    SELECT *, EXISTS (FROM trending_staged t
                      WHERE t.country = s.country AND t.trending_date = s.last_day + 1) AS has_ended
    FROM stays s
), lengths AS (
    SELECT country, chart_days,
           (sum(count(*)) OVER (PARTITION BY country ORDER BY chart_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
    FROM judged
    GROUP BY country, chart_days
)
SELECT *, product((at_risk - ended) / at_risk) OVER (PARTITION BY country ORDER BY chart_days)
              AS survival
FROM lengths
