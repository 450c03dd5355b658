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
cum AS (
    SELECT s.batch_id, i.item FROM sizes s JOIN items i ON i.batch_id <= s.batch_id WHERE i.item BETWEEN 5 AND 200
),
per AS (
    SELECT batch_id, item, count(*) AS f FROM cum GROUP BY batch_id, item
)
SELECT s.batch_id,
       CAST((SELECT sum(n) FROM sizes s2 WHERE s2.batch_id <= s.batch_id) AS BIGINT) AS n_items,
       CAST(coalesce((SELECT sum(f) FROM per p WHERE p.batch_id = s.batch_id), 0) AS BIGINT) AS n_in_range,
       CAST(coalesce((SELECT sum(CAST(f AS DOUBLE) * f) FROM per p WHERE p.batch_id = s.batch_id), 0) AS DOUBLE) AS f2
FROM sizes s
