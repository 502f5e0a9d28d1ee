-- One row per field of each raw record, with every reading of its text.
WITH cells AS (
    SELECT *
    FROM (SELECT row_number() OVER (ORDER BY r) AS record_no, r.* FROM trending_raw r)
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
        video_id, trending_date, title, channel_title, category_id, publish_time, tags,
        views, likes, dislikes, comment_count, description))
), parts AS (
    SELECT *,
           try_cast(regexp_extract(raw_text, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT) AS n,
           regexp_extract(raw_text, '^(\d\d)\.(\d\d?)\.(\d\d?)$', ['y', 'd', 'm']) AS d,
           regexp_extract(
               raw_text,
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?'
                   || '(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['day', 'h', 'm', 's', 'fraction', 'sign', 'zh', 'zm']) AS t
    FROM cells
)
SELECT record_no, source_file, landed_at, column_name, raw_text,
       CASE WHEN raw_text NOT IN (
           '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
           'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN raw_text END AS as_text,
       CASE WHEN column_name <> 'category_id' OR n BETWEEN -2147483648 AND 2147483647
            THEN n END AS as_number,
       try_cast(if(d.y >= '69', '19', '20') || d.y || '-' || d.m || '-' || d.d AS DATE) AS as_date,
       CASE WHEN t.day[:4] BETWEEN '1678' AND '2261' AND t.h < '24' AND t.m < '60'
                 AND t.s < '60' AND t.zm < '60' AND t.zh || t.zm <= '1800'
            THEN timezone('UTC', try_cast(t.day AS DATE)::TIMESTAMP
                 + to_hours(('0' || t.h)::INT) + to_minutes(('0' || t.m)::INT)
                 + to_microseconds((t.s || rpad(t.fraction[:6], 6, '0'))::BIGINT)
                 - if(t.sign = '-', -1, 1)
                   * to_minutes(60 * ('0' || t.zh)::INT + ('0' || t.zm)::INT))
       END AS as_time
FROM parts
