WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT CAST(((('0x' || substr(md5('42:' || CAST(u AS VARCHAR) || ':' || CAST(v AS VARCHAR)), 1, 8))::BIGINT) % 4) AS INT) AS bucket, CAST(count(*) AS BIGINT) AS n_edges FROM simple GROUP BY 1
