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
tokens AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[,]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(regexp_replace(line, '[,]+$', ''), '[,]') END) AS token FROM texts)
SELECT token || ',' || CAST(COUNT(*) AS VARCHAR) AS value FROM tokens GROUP BY token
