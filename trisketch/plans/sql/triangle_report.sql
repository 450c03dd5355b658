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
    SELECT row_id, a, b, c, d FROM hash_rows WHERE row_id < 5
),
trials AS (
    SELECT r.row_id AS trial,
           16 * (SELECT count(*) FROM tri t WHERE (((r.a * (((t.x % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((t.y % 8191) + 8191) % 8191) + r.b) % 8191) % 4) AND (((r.a * (((t.y % 8191) + 8191) % 8191) + r.b) % 8191) % 4) = (((r.a * (((t.z % 8191) + 8191) % 8191) + r.b) % 8191) % 4)) AS estimate
    FROM hr r
)
SELECT * FROM (
    SELECT 'color_median' AS method, CAST((SELECT count(*) FROM graph_edges) AS BIGINT) AS n_edges, 4 AS colors, 5 AS repeats,
           CAST((SELECT trunc(median(CAST(estimate AS DOUBLE))) FROM trials) AS BIGINT) AS triangles
    UNION ALL
    SELECT 'edge_bucket', CAST((SELECT count(*) FROM graph_edges) AS BIGINT), 4, 1,
           CAST(16 * (SELECT count(*) FROM tri t WHERE ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.y AS VARCHAR)), 1, 8))::BIGINT) % 4) = ((('0x' || substr(md5('42:' || CAST(t.y AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4) AND ((('0x' || substr(md5('42:' || CAST(t.y AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4) = ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4)) AS BIGINT)
    UNION ALL
    SELECT 'exact', CAST((SELECT count(*) FROM graph_edges) AS BIGINT), 4, 1, CAST((SELECT count(*) FROM tri) AS BIGINT)
)
