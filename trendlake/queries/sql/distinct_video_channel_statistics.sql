SELECT channel_title, sum(n)::BIGINT AS appearances, count(*) AS distinct_videos,
       sum(peak)::BIGINT AS peak_views_sum, sum(total)::BIGINT AS total_views,
       sum(total) / nullif(sum(peak), 0) AS overcount
FROM (
    SELECT channel_title, count(*) AS n, max(views) AS peak, sum(views) AS total
    FROM trending_staged
    GROUP BY channel_title, video_id
)
GROUP BY channel_title
