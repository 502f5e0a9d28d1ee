SELECT category_id,
       (row_number() OVER (PARTITION BY category_id ORDER BY videos DESC, tag))::INT AS place,
       tag, videos,
       videos / (SELECT count(DISTINCT video_id) FROM trending_staged s
                 WHERE s.category_id IS NOT DISTINCT FROM t.category_id) AS share
FROM (SELECT category_id, tag, count(DISTINCT video_id) AS videos FROM ${tag_uses} GROUP BY ALL) t
QUALIFY place <= 20
