WITH envelopes AS (SELECT DISTINCT * FROM change_events),
keyed AS (
    SELECT source.db AS db, source."table" AS tbl,
        CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS id,
        op, after, op <> 'r' AS after_snapshot, source.file AS file, source.pos AS pos, source."row" AS rw
    FROM envelopes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY db, tbl, id ORDER BY after_snapshot DESC, file DESC, pos DESC, rw DESC) AS rn
    FROM keyed
)
SELECT db, tbl AS "table", id, after AS image
FROM ranked
WHERE rn = 1 AND op <> 'd'
