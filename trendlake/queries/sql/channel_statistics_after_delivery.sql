WITH refreshed AS ${rows_after_delivery}
SELECT * FROM (WITH trending_staged AS (FROM refreshed) FROM ${channel_statistics})
