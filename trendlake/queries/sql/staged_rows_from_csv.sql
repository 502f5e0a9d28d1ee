SELECT * REPLACE (
    nullif(video_id, '') AS video_id, nullif(title, '') AS title,
    nullif(channel_title, '') AS channel_title, nullif(tags, '') AS tags,
    nullif(description, '') AS description, nullif(source_file, '') AS source_file,
    nullif(country, '') AS country)
FROM trending_staged
