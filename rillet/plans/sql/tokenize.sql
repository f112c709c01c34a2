-- Distinct word_lines records decoded as UTF-8 (invalid bytes are absent from this topic's promise, so decode strictly).
WITH lines AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value
    FROM kafka_records
    WHERE topic = 'word_lines'
),
texts AS (
    SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id,
        "timestamp", decode(value) AS line
    FROM lines
),
split AS (SELECT id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[,，\t\n\x0B\f\r ]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(regexp_replace(line, '[,，\t\n\x0B\f\r ]+$', ''), '[,，\t\n\x0B\f\r ]') END AS toks FROM texts)
SELECT id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM split, range(1, 1 + len(toks)) AS r(i)
