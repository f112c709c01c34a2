WITH envelopes AS (SELECT DISTINCT * FROM change_events)
SELECT source.db AS db, source."table" AS "table",
    COALESCE(before, MAP {}::MAP(VARCHAR, VARCHAR)) AS before,
    COALESCE(after, MAP {}::MAP(VARCHAR, VARCHAR)) AS after,
    CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS op,
    source.file AS pos_file, source.pos AS pos, source."row" AS "row"
FROM envelopes
