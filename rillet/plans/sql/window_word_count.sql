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
words AS (
    SELECT epoch_ms("timestamp") AS t, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word
    FROM texts
)
SELECT make_timestamp((t - (t % 5000)) * 1000) AS window_start,
    make_timestamp((t - (t % 5000) + 5000) * 1000) AS window_end, word, COUNT(*) AS n
FROM words
WHERE word <> ''
GROUP BY ALL
