WITH RECURSIVE sightings AS (
    SELECT DISTINCT video_id, channel_title FROM trending_staged WHERE channel_title IS NOT NULL
), links AS (
    SELECT DISTINCT a.channel_title AS a, b.channel_title AS b
    FROM sightings a JOIN sightings b USING (video_id)
), reach(channel_title, other) AS (
    FROM links
    UNION
    SELECT channel_title, b FROM reach JOIN links ON other = a
), titles AS (
    SELECT channel_title AS other, count(*) AS n, max(trending_date) AS last_seen
    FROM trending_staged
    GROUP BY channel_title
)
SELECT channel_title, first(other ORDER BY last_seen DESC, other) AS current_title,
       count(*) AS group_size, sum(n)::BIGINT AS group_rows
FROM reach JOIN titles USING (other)
GROUP BY channel_title
