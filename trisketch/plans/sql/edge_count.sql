SELECT CAST(count(*) AS BIGINT) AS n_edges FROM graph_edges
