WITH videos AS (
    SELECT category_id, video_id, [views, likes, dislikes, comment_count] AS counts
    FROM trending_staged
    WHERE views >= 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0
    QUALIFY row_number() OVER (
        PARTITION BY category_id, video_id ORDER BY trending_date DESC, counts DESC) = 1
), cells AS (
    SELECT category_id, video_id, unnest([1, 2, 3, 4]) AS place, unnest(counts) AS amount,
           unnest(['views', 'likes', 'dislikes', 'comment_count']) AS measure
    FROM videos
), ranked AS (
    SELECT *, (rank() OVER scale + count(*) OVER scale) / 2 AS mean_rank
    FROM cells
    WINDOW scale AS (PARTITION BY category_id, measure ORDER BY amount)
), pairs AS (
    SELECT a.category_id, a.measure AS measure_a, b.measure AS measure_b, count(*) AS videos,
           min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) AS varies,
           corr(a.amount, b.amount) AS by_value, corr(a.mean_rank, b.mean_rank) AS by_rank
    FROM ranked a JOIN ranked b
      ON a.category_id IS NOT DISTINCT FROM b.category_id AND a.video_id = b.video_id
     AND a.place < b.place
    GROUP BY ALL
)
SELECT category_id, measure_a, measure_b, videos,
       CASE WHEN varies THEN if(abs(by_value) < 1e-9, 0, by_value) END AS pearson,
       CASE WHEN varies THEN if(abs(by_rank) < 1e-9, 0, by_rank) END AS spearman
FROM pairs
