SELECT unnest(['parquet', 'orc', 'json']) AS file_format, *
FROM (
    SELECT source_file, count(*) AS row_count, count(*) - count(channel_title) AS null_channels,
           count(*) FILTER (description = '') AS empty_descriptions,
           sum(views)::BIGINT AS total_views,
           sum(length(title) + length(description))::BIGINT AS text_chars,
           min(trending_date) AS first_date, max(publish_time) AS last_publish_time
    FROM trending_staged
    GROUP BY source_file
)
