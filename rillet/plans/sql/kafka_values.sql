WITH recs AS (SELECT DISTINCT topic, "partition", "offset", value FROM kafka_records)
SELECT topic, "partition", "offset", decode(value) AS value
FROM recs
WHERE topic IN ('word_lines', 'canal_binlog')
