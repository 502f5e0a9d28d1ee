SELECT channel_title, ln(avg(views)) AS log_views,
       ln((1 + sum(likes)) / sum(views)) AS log_like_rate,
       ln((1 + sum(dislikes)) / sum(views)) AS log_dislike_rate,
       ln((1 + sum(comment_count)) / sum(views)) AS log_comment_rate
FROM trending_staged
WHERE channel_title IS NOT NULL AND views > 0 AND likes >= 0 AND dislikes >= 0
  AND comment_count >= 0
GROUP BY channel_title
