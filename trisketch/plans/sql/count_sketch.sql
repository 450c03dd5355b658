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
),
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 5
),
probe AS (
    SELECT h.item, h.freq, r.row_id,
           ((r.a * (((h.item % 8191) + 8191) % 8191) + r.b) % 8191) % 64 AS bucket,
           2 * (((r.c * (((h.item % 8191) + 8191) % 8191) + r.d) % 8191) % 2) - 1 AS sign
    FROM hist h CROSS JOIN hr r
),
cells AS (
    SELECT row_id, bucket, sum(sign * freq) AS counter FROM probe GROUP BY row_id, bucket
),
sq AS (
    SELECT p.item, median(CAST(coalesce(c.counter, 0) AS DOUBLE) * CAST(coalesce(c.counter, 0) AS DOUBLE)) AS sq_estimate
    FROM probe p LEFT JOIN cells c ON c.row_id = p.row_id AND c.bucket = p.bucket
    GROUP BY p.item
)
SELECT CAST(row_id AS INT) AS row_id, CAST(bucket AS INT) AS bucket, CAST(counter AS BIGINT) AS counter FROM cells
