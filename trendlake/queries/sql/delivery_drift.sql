WITH both_sides AS (
    SELECT false AS is_new, country, category_id, views, likes, dislikes, comment_count
    FROM trending_staged
    UNION ALL
    SELECT true, country, category_id, views, likes, dislikes, comment_count
    FROM ${cleaned_records}
), bins AS (
    SELECT country, field, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS came,
           CASE WHEN number IS NULL THEN 'missing'
                WHEN field = 'category_id' THEN number::VARCHAR
                WHEN number < 0 THEN 'negative'
                WHEN number = 0 THEN 'zero'
                ELSE length(number::VARCHAR) || '-digit' END AS bin
    FROM both_sides
    UNPIVOT INCLUDE NULLS (number FOR field IN (category_id, views, likes, dislikes, comment_count))
    GROUP BY country, field, bin
), shares AS (
    SELECT *, sum(was) OVER whole AS all_was, sum(came) OVER whole AS all_came,
           (2 * was + 1) / sum(2 * was + 1) OVER whole AS p,
           (2 * came + 1) / sum(2 * came + 1) OVER whole AS q
    FROM bins
    WINDOW whole AS (PARTITION BY country, field)
)
SELECT country, field, all_was::BIGINT AS rows_before, all_came::BIGINT AS rows_delivered,
       sum((q - p) * ln(q / p)) AS drift,
       first(bin ORDER BY abs(came * all_was - was * all_came) DESC, bin) AS most_moved
FROM shares
WHERE all_was > 0 AND all_came > 0
GROUP BY ALL
