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
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 5
),
bh AS (
    SELECT batch_id, item, count(*) AS freq FROM items WHERE item BETWEEN 5 AND 200 GROUP BY batch_id, item
)
SELECT batch_id, CAST(r.row_id AS INT) AS row_id, CAST(((r.a * (((item % 8191) + 8191) % 8191) + r.b) % 8191) % 64 AS INT) AS bucket,
       CAST(sum((2 * (((r.c * (((item % 8191) + 8191) % 8191) + r.d) % 8191) % 2) - 1) * freq) AS BIGINT) AS counter
FROM bh CROSS JOIN hr r GROUP BY 1, 2, 3
