SELECT video_id, first(category_id ORDER BY votes DESC, category_id) AS actual_category_id,
       actual_category_id IS NOT NULL AND min(debut) < '2024-02-01' AS is_training
FROM (SELECT video_id, category_id, count(category_id) AS votes, min(trending_date) AS debut
      FROM trending_staged GROUP BY ALL)
GROUP BY video_id
