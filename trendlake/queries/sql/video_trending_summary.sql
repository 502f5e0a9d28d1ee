SELECT video_id, min(trending_date) AS first_date, max(trending_date) AS last_date,
       count(DISTINCT trending_date) AS days_trending, count(DISTINCT country) AS country_count,
       coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries,
       max(views) AS peak_views,
       first(title ORDER BY trending_date DESC, views DESC NULLS LAST, title) AS latest_title,
       first(channel_title ORDER BY trending_date DESC, views DESC NULLS LAST, title, channel_title)
           AS latest_channel
FROM trending_staged
GROUP BY video_id
