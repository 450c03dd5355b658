WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 1
),
verts AS (
    SELECT u AS vertex FROM simple UNION SELECT v FROM simple
),
vc AS (
    SELECT (((r.a * (((vertex % 8191) + 8191) % 8191) + r.b) % 8191) % 4) AS color, count(*) AS n_vertices FROM verts CROSS JOIN hr r GROUP BY 1
),
ec AS (
    SELECT (((r.a * (((u % 8191) + 8191) % 8191) + r.b) % 8191) % 4) AS color, count(*) AS n_edges FROM simple CROSS JOIN hr r
    WHERE (((r.a * (((u % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((v % 8191) + 8191) % 8191) + r.b) % 8191) % 4) GROUP BY 1
)
SELECT CAST(vc.color AS INT) AS color, CAST(vc.n_vertices AS BIGINT) AS n_vertices,
       CAST(coalesce(ec.n_edges, 0) AS BIGINT) AS n_edges
FROM vc LEFT JOIN ec USING (color)
