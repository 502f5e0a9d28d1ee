-- One row per staged row and distinct tag of it.
SELECT *
FROM (
    SELECT video_id, category_id,
           unnest(list_distinct([lower(trim(t, ' "')) FOR t IN string_split(tags, '|')])) AS tag
    FROM trending_staged
)
WHERE tag NOT IN ('', '[none]')
