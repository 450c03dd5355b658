WITH fields AS (
    SELECT list_transform(string_split(value, ',')[1:3], lambda f: trim(f, ' ' || chr(9) || chr(13))) AS f
    FROM edge_lines
    WHERE string_split(path, '/')[2] = 'coauthor-cliques'
),
parsed AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst, TRY_CAST(f[3] AS BIGINT) AS year
    FROM fields
    WHERE len(f) = 3 AND len(list_filter(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) = 3
),
links AS (
    SELECT least(src, dst) AS u, greatest(src, dst) AS v, min(year) AS year
    FROM parsed
    WHERE src IS NOT NULL AND dst IS NOT NULL AND year IS NOT NULL AND src <> dst
    GROUP BY ALL
),
closed AS (
    SELECT greatest(a.year, b.year, c.year) AS year
    FROM links a
    JOIN links b ON b.u = a.v
    JOIN links c ON c.u = a.u AND c.v = b.v
)
SELECT year, CAST(count(*) AS BIGINT) AS new_links,
       CAST((SELECT count(*) FROM closed c WHERE c.year = l.year) AS BIGINT) AS closed_triangles
FROM links l
GROUP BY year
