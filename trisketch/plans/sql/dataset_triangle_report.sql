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
),
dsimple AS (
    SELECT DISTINCT dataset, least(src, dst) AS u, greatest(src, dst) AS v
    FROM classified WHERE reason IS NULL AND src <> dst
),
dtri AS (
    SELECT e1.dataset, e1.u AS x, e1.v AS y, e2.v AS z
    FROM dsimple e1
    JOIN dsimple e2 ON e2.dataset = e1.dataset AND e2.u = e1.v
    JOIN dsimple e3 ON e3.dataset = e1.dataset AND e3.u = e1.u AND e3.v = e2.v
),
datasets AS (
    SELECT dataset, count(*) AS n_edges FROM classified WHERE reason IS NULL GROUP BY dataset
),
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 5
),
trials AS (
    SELECT d.dataset, r.row_id,
           16 * (SELECT count(*) FROM dtri t WHERE t.dataset = d.dataset
                   AND (((r.a * (((t.x % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((t.y % 8191) + 8191) % 8191) + r.b) % 8191) % 4)
                   AND (((r.a * (((t.y % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((t.z % 8191) + 8191) % 8191) + r.b) % 8191) % 4)) AS est
    FROM datasets d CROSS JOIN hr r
)
SELECT d.dataset, CAST(d.n_edges AS BIGINT) AS n_edges,
       CAST((SELECT trunc(median(CAST(est AS DOUBLE))) FROM trials t WHERE t.dataset = d.dataset) AS BIGINT) AS color_median,
       CAST(16 * (SELECT count(*) FROM dtri t WHERE t.dataset = d.dataset
                    AND ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.y AS VARCHAR)), 1, 8))::BIGINT) % 4) = ((('0x' || substr(md5('42:' || CAST(t.y AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4)
                    AND ((('0x' || substr(md5('42:' || CAST(t.y AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4) = ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4)) AS BIGINT) AS bucket_estimate,
       CAST((SELECT count(*) FROM dtri t WHERE t.dataset = d.dataset) AS BIGINT) AS triangles
FROM datasets d
