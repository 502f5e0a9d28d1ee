SELECT * FROM trending_staged WHERE source_file NOT IN (SELECT source_file FROM trending_raw)
UNION ALL BY NAME
SELECT * FROM ${cleaned_records}
