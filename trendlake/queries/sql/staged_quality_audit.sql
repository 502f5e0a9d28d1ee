SELECT source_file, count(*) AS row_count,
       count(*) FILTER (title = '') AS empty_title,
       count(*) FILTER (channel_title IS NULL) AS null_channel,
       count(*) FILTER (channel_title LIKE ' %' OR channel_title LIKE '% ') AS padded_channel,
       count(*) FILTER (category_id IS NULL) AS null_category,
       count(*) FILTER (views IS NULL OR likes IS NULL OR dislikes IS NULL
                        OR comment_count IS NULL) AS null_counts,
       count(*) FILTER (views < 0 OR likes < 0 OR dislikes < 0 OR comment_count < 0)
           AS negative_counts,
       count(*) FILTER (views = 0) AS zero_views,
       count(*) FILTER (likes > views) AS likes_over_views,
       count(*) FILTER (make_timestamp(epoch_us(publish_time))::DATE > trending_date)
           AS published_after_trending
FROM trending_staged
GROUP BY source_file
