WITH per_line AS (
    SELECT batch_id, line_no, count(*) AS copies FROM stream_lines GROUP BY batch_id, line_no
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(max(copies) AS BIGINT) AS copies
FROM per_line GROUP BY batch_id HAVING max(copies) > 1
