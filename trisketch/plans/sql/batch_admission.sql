WITH lines AS (
    SELECT DISTINCT batch_id, line_no, batch_time, landed_at, line FROM stream_lines
),
parsed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM lines
),
classified AS (
    SELECT batch_id, line_no, batch_time, line,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item,
           CASE WHEN line IS NULL THEN 'null'
                WHEN s = '' THEN 'blank'
                WHEN regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NULL THEN 'out_of_range'
                WHEN NOT regexp_full_match(s, '[+-]?[0-9]+') THEN 'not_integer' END AS reason
    FROM parsed
),
items AS (
    SELECT batch_id, line_no, item FROM classified WHERE reason IS NULL
),
sizes AS (
    SELECT batch_id, count(*) AS n FROM lines GROUP BY batch_id
),
adm AS (
    SELECT batch_id, n,
           coalesce(sum(n) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM sizes
)
SELECT batch_id, CAST(n AS BIGINT) AS n_lines, CAST(earlier AS BIGINT) AS earlier_lines, earlier < 10000000 AS admitted FROM adm
