WITH lists AS (
    SELECT file_name, json_extract(if(json_valid(content), content, '{}'), '$.items[*]') AS items
    FROM category_files
), elements AS (
    SELECT file_name, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM lists
)
SELECT file_name, position,
       nullif(regexp_extract(file_name, '^([A-Z]{2})_category_id\.json$', 1), '') AS country,
       try_cast(regexp_extract(item ->> '$.id', '^[0-9]+$') AS INT) AS category_id,
       item ->> '$.snippet.title' AS category_title,
       try_cast(item ->> '$.snippet.assignable' AS BOOLEAN) AS assignable
FROM elements
