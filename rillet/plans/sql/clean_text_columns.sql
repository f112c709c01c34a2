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
)
SELECT id, upper(line) AS upper, lower(line) AS lower, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
    regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AS non_empty, 'line:' || regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tagged
FROM texts
