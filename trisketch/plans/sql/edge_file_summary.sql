WITH split AS (
    SELECT path, line_no, value, string_split(path, '/')[2] AS dataset,
           string_split(value, ',') AS f, trim(value, ' ' || chr(9) || chr(13)) AS sv
    FROM edge_lines
),
fields AS (
    SELECT *, trim(f[1], ' ' || chr(9) || chr(13)) AS f1, CASE WHEN len(f) >= 2 THEN trim(f[2], ' ' || chr(9) || chr(13)) END AS f2
    FROM split
),
parsed AS (
    SELECT dataset, path, line_no, value,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS dst,
           sv, len(f) AS nf
    FROM fields
),
classified AS (
    SELECT *, CASE WHEN sv = '' THEN 'blank'
                   WHEN nf < 2 THEN 'too_few_fields'
                   WHEN src IS NULL OR dst IS NULL THEN 'bad_number' END AS reason
    FROM parsed
)
SELECT path, any_value(dataset) AS dataset,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(reason) AS BIGINT) AS n_malformed,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_edges,
       CAST(count(*) FILTER (WHERE reason IS NULL AND src = dst) AS BIGINT) AS n_self_loops,
       CAST(count(DISTINCT CASE WHEN reason IS NULL AND src <> dst THEN (least(src, dst), greatest(src, dst)) END) AS BIGINT) AS n_simple
FROM classified GROUP BY path
