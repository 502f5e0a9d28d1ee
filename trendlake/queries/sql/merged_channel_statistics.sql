WITH renamed AS (
    SELECT * REPLACE (current_title AS channel_title)
    FROM trending_staged LEFT JOIN ${channel_alias_groups} USING (channel_title)
)
SELECT * FROM (WITH trending_staged AS (FROM renamed) FROM ${channel_statistics})
