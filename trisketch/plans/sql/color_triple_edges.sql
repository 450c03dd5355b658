WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 1
),
cols AS (
    SELECT u, v, (((r.a * (((u % 8191) + 8191) % 8191) + r.b) % 8191) % 3) AS cu, (((r.a * (((v % 8191) + 8191) % 8191) + r.b) % 8191) % 3) AS cv FROM simple CROSS JOIN hr r
),
rep AS (
    SELECT u, v, least(cu, cv, i) AS c1, cu + cv + i - least(cu, cv, i) - greatest(cu, cv, i) AS c2,
           greatest(cu, cv, i) AS c3
    FROM cols CROSS JOIN range(3) t(i)
)
SELECT CAST(c1 AS INT) AS c1, CAST(c2 AS INT) AS c2, CAST(c3 AS INT) AS c3, u, v FROM rep
