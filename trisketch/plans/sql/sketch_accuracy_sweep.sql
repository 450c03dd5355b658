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
),
ch AS (
    SELECT k.config_id, i.item, count(*) AS freq
    FROM sketch_configs k JOIN adm a ON a.earlier < 9223372036854775807
    JOIN items i ON i.batch_id = a.batch_id AND i.item BETWEEN k.lo AND k.hi
    GROUP BY k.config_id, i.item
),
probe AS (
    SELECT h.config_id, h.item, h.freq, r.row_id,
           ((r.a * (((h.item % 8191) + 8191) % 8191) + r.b) % 8191) % k.width AS bucket,
           2 * (((r.c * (((h.item % 8191) + 8191) % 8191) + r.d) % 8191) % 2) - 1 AS sign
    FROM ch h JOIN sketch_configs k USING (config_id) JOIN hash_rows r ON r.row_id < k.depth
),
cells AS (
    SELECT config_id, row_id, bucket, sum(sign * freq) AS counter FROM probe GROUP BY 1, 2, 3
),
sq AS (
    SELECT p.config_id, p.item, median(CAST(coalesce(c.counter, 0) AS DOUBLE) * CAST(coalesce(c.counter, 0) AS DOUBLE)) AS s
    FROM probe p LEFT JOIN cells c USING (config_id, row_id, bucket) GROUP BY 1, 2
),
ex AS (
    SELECT config_id, sum(freq) AS n, count(*) AS nd, max(item) AS mx, sum(CAST(freq AS DOUBLE) * freq) AS f2
    FROM ch GROUP BY config_id
),
ap AS (
    SELECT config_id, sum(s) AS f2a FROM sq GROUP BY config_id
),
len AS (
    SELECT k.config_id, sum(a.n) AS n_items FROM sketch_configs k JOIN adm a ON a.earlier < 9223372036854775807 GROUP BY k.config_id
)
SELECT k.config_id, k.depth, k.width, k.lo, k.hi,
       e.f2 / nullif(CAST(e.n AS DOUBLE) ^ 2, 0) AS f2_norm,
       ap.f2a / nullif(CAST(e.n AS DOUBLE) ^ 2, 0) AS f2_approx_norm,
       abs(ap.f2a / nullif(CAST(e.n AS DOUBLE) ^ 2, 0) - e.f2 / nullif(CAST(e.n AS DOUBLE) ^ 2, 0))
           / (e.f2 / nullif(CAST(e.n AS DOUBLE) ^ 2, 0)) AS rel_error
FROM sketch_configs k LEFT JOIN ex e USING (config_id) LEFT JOIN ap USING (config_id)
