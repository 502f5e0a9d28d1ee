SELECT video_id, milestone, trending_date AS reached_on, views AS views_then
FROM (SELECT *, unnest([100000, 1000000, 10000000, 100000000])::BIGINT AS milestone
      FROM trending_staged)
WHERE views >= milestone
QUALIFY 1 = row_number() OVER (PARTITION BY video_id, milestone ORDER BY trending_date, views DESC)
