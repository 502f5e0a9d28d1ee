WITH viewed AS (
    SELECT channel_title, count(*) AS places, sum(views)::BIGINT AS listed_views
    FROM ${top_videos_by_views}
    GROUP BY ALL
), engaging AS (
    SELECT channel_title, count(*) AS places, max(engagement_rate) AS best_engagement_rate
    FROM ${high_engagement_videos}
    GROUP BY ALL
)
SELECT c.channel_title, coalesce(v.places, 0) AS view_places,
       coalesce(e.places, 0) AS engagement_places, listed_views, best_engagement_rate,
       total_videos, total_views
FROM ${channel_statistics} c
LEFT JOIN viewed v ON v.channel_title IS NOT DISTINCT FROM c.channel_title
LEFT JOIN engaging e ON e.channel_title IS NOT DISTINCT FROM c.channel_title
WHERE v.places > 0 OR e.places > 0
