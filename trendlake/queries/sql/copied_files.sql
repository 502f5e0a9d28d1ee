SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY length(file_name), file_name)
           AS copy_of,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM feed_files
WHERE regexp_full_match(file_name, '[^/\\]*\.(csv|json)') AND octet_length(content) > 0
QUALIFY file_name <> copy_of
