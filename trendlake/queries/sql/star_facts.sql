-- The facts with their dimensions' attributes. The keys' values are free, so they are left out.
WITH titles AS (
    SELECT country, category_id, arg_min(category_title, position) AS category_title
    FROM ${category_names}
    WHERE category_title IS NOT NULL
    GROUP BY ALL
), loads AS (
    SELECT 1 AS load_no, * FROM trending_staged
    UNION ALL BY NAME
    SELECT 2 AS load_no, * FROM ${cleaned_records}
)
SELECT country, video_id, trending_date, channel_title, category_id, category_title,
       views, likes, dislikes, comment_count
FROM loads LEFT JOIN titles USING (country, category_id)
QUALIFY row_number() OVER (
    PARTITION BY country, video_id, trending_date
    ORDER BY load_no DESC, views DESC, likes DESC, dislikes DESC, comment_count DESC,
             channel_title, category_id) = 1
