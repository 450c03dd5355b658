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
bk AS (
    SELECT DISTINCT ((('0x' || substr(md5('42:' || CAST(u AS VARCHAR) || ':' || CAST(v AS VARCHAR)), 1, 8))::BIGINT) % 4) AS bucket FROM simple
),
tc AS (
    SELECT ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.y AS VARCHAR)), 1, 8))::BIGINT) % 4) AS bucket, count(*) AS n FROM tri t WHERE ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.y AS VARCHAR)), 1, 8))::BIGINT) % 4) = ((('0x' || substr(md5('42:' || CAST(t.y AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4) AND ((('0x' || substr(md5('42:' || CAST(t.y AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4) = ((('0x' || substr(md5('42:' || CAST(t.x AS VARCHAR) || ':' || CAST(t.z AS VARCHAR)), 1, 8))::BIGINT) % 4) GROUP BY 1
)
SELECT CAST(bk.bucket AS INT) AS bucket, CAST(coalesce(tc.n, 0) AS BIGINT) AS triangles FROM bk LEFT JOIN tc USING (bucket)
