WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 1
)
SELECT CAST((((r.a * (((u % 8191) + 8191) % 8191) + r.b) % 8191) % 4) AS INT) AS color, u, v
FROM simple CROSS JOIN hr r
WHERE (((r.a * (((u % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((v % 8191) + 8191) % 8191) + r.b) % 8191) % 4)
