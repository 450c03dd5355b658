WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
degrees AS (
    SELECT vertex, count(*) AS d, CAST(1 AS BIGINT) << (length(bin(count(*))) - 1) AS low
    FROM (SELECT unnest([u, v]) AS vertex FROM simple)
    GROUP BY vertex
),
tri AS (
    SELECT greatest(a.low, b.low, c.low) AS low
    FROM simple e1
    JOIN simple e2 ON e2.u = e1.v
    JOIN simple e3 ON e3.u = e1.u AND e3.v = e2.v
    JOIN degrees a ON a.vertex = e1.u
    JOIN degrees b ON b.vertex = e1.v
    JOIN degrees c ON c.vertex = e2.v
)
SELECT low AS min_degree, CAST(count(*) AS BIGINT) AS n_vertices, CAST(sum(d * (d - 1) / 2) AS BIGINT) AS neighbor_pairs,
       CAST((SELECT count(*) FROM tri t WHERE t.low = degrees.low) AS BIGINT) AS triangles
FROM degrees
GROUP BY low
