WITH envelopes AS (SELECT DISTINCT * FROM change_events)
SELECT source.db AS db, source."table" AS "table", before['id'] AS id, source.file AS file, source.pos AS pos,
    source."row" AS "row", false AS is_add, before AS image
FROM envelopes WHERE op IN ('u', 'd') AND before IS NOT NULL
UNION ALL
SELECT source.db, source."table", after['id'], source.file, source.pos, source."row", true, after
FROM envelopes WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL
