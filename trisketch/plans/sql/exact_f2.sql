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
hist AS (
    SELECT item, count(*) AS freq FROM items WHERE item BETWEEN 5 AND 200 GROUP BY item
)
SELECT CAST(coalesce(sum(CAST(freq AS DOUBLE) * freq), 0) AS DOUBLE) AS f2,
       CAST(sum(CAST(freq AS DOUBLE) * freq) / nullif(CAST(sum(freq) AS DOUBLE) ^ 2, 0) AS DOUBLE) AS f2_norm
FROM hist
