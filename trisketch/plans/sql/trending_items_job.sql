WITH lines AS (
    SELECT DISTINCT batch_id, line_no, batch_time, line FROM stream_lines
),
stripped AS (
    SELECT date_trunc('second', batch_time) AS s, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM lines
),
counts AS (
    SELECT s, TRY_CAST(t AS BIGINT) AS item, count(*) AS freq
    FROM stripped
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT coalesce(n.s, p.s + INTERVAL 1 SECOND) AS s, coalesce(n.item, p.item) AS item,
           coalesce(n.freq, 0) AS freq, coalesce(p.freq, 0) AS prev_freq
    FROM counts n
    FULL JOIN counts p ON n.s = p.s + INTERVAL 1 SECOND AND n.item = p.item
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY s ORDER BY abs(freq - prev_freq) DESC, item) AS r
    FROM changes
    WHERE freq <> prev_freq AND s IN (SELECT s FROM counts) AND s > (SELECT min(s) FROM counts)
)
SELECT s AS second_start, item, CAST(freq AS BIGINT) AS freq, CAST(prev_freq AS BIGINT) AS prev_freq
FROM ranked
WHERE r <= 10
