WITH titles AS (
    SELECT country, category_id, arg_min(category_title, position) AS category_title
    FROM ${category_names}
    WHERE category_title IS NOT NULL
    GROUP BY ALL
)
SELECT country, category_id, category_title, count(*) AS video_count, avg(views) AS avg_views,
       avg(likes) AS avg_likes, avg(dislikes) AS avg_dislikes
FROM trending_staged LEFT JOIN titles USING (country, category_id)
GROUP BY ALL
