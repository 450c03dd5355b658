WITH simple AS (
    SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
    FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT
    CAST((SELECT count(*) FROM graph_edges) AS BIGINT) AS n_rows,
    CAST((SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS BIGINT) AS n_null,
    CAST((SELECT count(*) FROM graph_edges WHERE src = dst) AS BIGINT) AS n_self_loops,
    CAST((SELECT count(*) FROM simple) AS BIGINT) AS n_simple,
    CAST((SELECT count(*) FROM graph_edges WHERE src <> dst) - (SELECT count(*) FROM simple) AS BIGINT) AS n_duplicate,
    CAST((SELECT count(*) FROM (SELECT u FROM simple UNION SELECT v FROM simple)) AS BIGINT) AS n_vertices
