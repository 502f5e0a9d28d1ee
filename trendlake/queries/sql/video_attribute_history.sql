WITH states AS (
    SELECT video_id, trending_date, title, channel_title, category_id
    FROM trending_staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY video_id, trending_date
        ORDER BY views DESC NULLS LAST, title, channel_title, category_id)
), changes AS (
    FROM states
    WINDOW w AS (PARTITION BY video_id ORDER BY trending_date)
    QUALIFY title IS DISTINCT FROM lag(title) OVER w
         OR channel_title IS DISTINCT FROM lag(channel_title) OVER w
         OR category_id IS DISTINCT FROM lag(category_id) OVER w
)
SELECT video_id, (row_number() OVER w)::INT AS version, title, channel_title, category_id,
       trending_date AS valid_from, lead(trending_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY video_id ORDER BY trending_date)
