WITH arrivals AS (
    SELECT country, video_id, min(trending_date) AS day,
           count(*) OVER (PARTITION BY country) AS videos
    FROM trending_staged
    WHERE country IS NOT NULL
    GROUP BY country, video_id
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_videos,
       count(*) / (max(a.videos) + max(b.videos) - count(*)) AS jaccard,
       count(*) FILTER (a.day < b.day) AS a_first, count(*) FILTER (a.day > b.day) AS b_first,
       count(*) FILTER (a.day = b.day) AS same_day, avg(b.day - a.day) AS avg_lead_days
FROM arrivals a JOIN arrivals b ON a.video_id = b.video_id AND a.country < b.country
GROUP BY a.country, b.country
