WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS videos
    FROM (SELECT DISTINCT video_id, tag FROM ${tag_uses})
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_videos,
       a.videos AS videos_a, b.videos AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.videos * b.videos) AS lift
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos
HAVING count(*) >= 5
