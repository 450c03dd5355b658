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
stored AS (
    SELECT batch_id, count(*) AS n_rows FROM stream_lines GROUP BY batch_id
)
SELECT j.batch_id, min(j.batch_time) AS batch_time, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE reason IS NULL AND item BETWEEN 5 AND 200) AS BIGINT) AS n_in_range,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_bad,
       CAST(any_value(s.n_rows) AS BIGINT) AS n_rows
FROM classified j JOIN stored s USING (batch_id) GROUP BY j.batch_id
