"""DuckDB reference SQL for :mod:`tillwise.queries.exports`."""

_RECORDS = r"""
fields AS (
    SELECT *, '("(?:[^"]|"")*"|[^",\r\n]*)' AS field,
           '^' || concat_ws(',', field, field, field, field) || '$' AS shape,
           list_transform(
               [regexp_extract(raw_line, shape, 1), regexp_extract(raw_line, shape, 2),
                regexp_extract(raw_line, shape, 3), regexp_extract(raw_line, shape, 4)],
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS text
    FROM till_exports
),
records AS (
    SELECT record_no, file_name, raw_line, try_cast(text[1] AS BIGINT) AS basket_id,
           try_strptime(text[2], '%Y-%m-%d %H:%M:%S') AS ts, text[3] AS item,
           try_cast(text[4] AS DECIMAL(18, 2)) AS price,
           CASE WHEN coalesce(raw_line, '')
                     IN ('', 'id_bon,data_bon,retail_product_name,SalePriceWithVAT') THEN 'skipped'
                WHEN NOT regexp_matches(raw_line, shape) THEN 'shape'
                WHEN NOT regexp_full_match(text[1], '[0-9]{1,18}') THEN 'basket_id'
                WHEN text[2] IS DISTINCT FROM strftime(ts, '%Y-%m-%d %H:%M:%S') THEN 'ts'
                WHEN NOT regexp_full_match(text[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'price'
                ELSE 'good' END AS verdict
    FROM fields
)"""

GOOD_RECORDS = f"""WITH {_RECORDS}
SELECT file_name, basket_id, ts, item, price FROM records WHERE verdict = 'good'"""

CSV_LOAD = f"""{GOOD_RECORDS}
AND file_name NOT IN (SELECT file_name FROM records WHERE verdict NOT IN ('good', 'skipped'))"""

CSV_BAD_RECORDS = f"""WITH {_RECORDS}
SELECT record_no, file_name, raw_line, verdict AS reason
FROM records WHERE verdict NOT IN ('good', 'skipped')"""

CSV_FILE_REPORT = f"""WITH {_RECORDS},
files AS (
    SELECT file_name, count(*) FILTER (verdict = 'skipped') AS n_skipped,
           count(*) FILTER (verdict = 'good') AS n_good, count(*) - n_skipped - n_good AS n_bad,
           count(DISTINCT basket_id) FILTER (verdict = 'good') AS n_baskets,
           min(ts) FILTER (verdict = 'good') AS first_ts,
           max(ts) FILTER (verdict = 'good') AS last_ts
    FROM records GROUP BY file_name
)
SELECT file_name,
       CASE WHEN n_bad > 0 THEN 'refused' WHEN n_good = 0 THEN 'empty' ELSE 'loaded' END AS status,
       * EXCLUDE file_name
FROM files"""
