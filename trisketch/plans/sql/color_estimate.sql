WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
    SELECT e1.u AS x, e1.v AS y, e2.v AS z
    FROM simple e1
    JOIN simple e2 ON e2.u = e1.v
    JOIN simple e3 ON e3.u = e1.u AND e3.v = e2.v
),
hr AS (
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 1
)
SELECT CAST(16 * count(*) AS BIGINT) AS estimate FROM tri t CROSS JOIN hr r WHERE (((r.a * (((t.x % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((t.y % 8191) + 8191) % 8191) + r.b) % 8191) % 4) AND (((r.a * (((t.y % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((t.z % 8191) + 8191) % 8191) + r.b) % 8191) % 4)
