WITH lines AS (SELECT DISTINCT topic, "partition", "offset", value FROM kafka_records WHERE topic = 'word_lines')
SELECT 'left' AS side, upper(decode(value)) AS value FROM lines
UNION ALL
SELECT 'right', CAST(CAST(amount AS BIGINT) * 10 AS VARCHAR) FROM order_items
