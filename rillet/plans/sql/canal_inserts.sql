WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM kafka_records
    WHERE topic = 'canal_binlog'
),
texts AS (
    SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS record_id,
        try(decode(value)) AS txt
    FROM recs
),
msgs AS (
    SELECT record_id, CAST(txt AS JSON) AS j
    FROM texts
    WHERE json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
),
inserts AS (
    SELECT record_id, j->>'table' AS tbl,
        CAST(j->'data' AS MAP(VARCHAR, VARCHAR)[]) AS data
    FROM msgs
    WHERE (j->>'type') = 'INSERT'
      AND regexp_full_match((j->>'database') || '.' || (j->>'table'), 'test\..*')
),
rows AS (
    SELECT record_id, tbl, CAST(i - 1 AS INTEGER) AS idx, data[i] AS r
    FROM inserts, range(1, 1 + COALESCE(len(data), 0)) AS s(i)
)
SELECT record_id, idx, tbl AS "table",
    map_from_entries(list_transform(map_entries(r), lambda e: {
        'key': array_to_string(list_transform(string_split(e.key, '_'),
            lambda p, n: CASE WHEN n = 1 THEN p ELSE upper(p[1]) || p[2:] END), ''),
        'value': e.value})) AS "row"
FROM rows
