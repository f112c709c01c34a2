-- Distinct app_access records whose bytes are UTF-8 text holding a JSON object.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM kafka_records
    WHERE topic = 'app_access'
),
texts AS (
    SELECT topic, "partition", "offset", try(decode(value)) AS txt
    FROM recs
),
objs AS (
    SELECT topic, "partition", "offset", CAST(txt AS JSON) AS j
    FROM texts
    WHERE json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
),
facts AS (SELECT topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS id, j->>'ip' AS ip FROM objs),
ipn AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
              AND TRY_CAST(split_part(t, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(t, '.', 2) AS BIGINT) <= 255
              AND TRY_CAST(split_part(t, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(t, '.', 4) AS BIGINT) <= 255
             THEN TRY_CAST(split_part(t, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(t, '.', 2) AS BIGINT) * 65536
                + TRY_CAST(split_part(t, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(t, '.', 4) AS BIGINT)
        END AS ip_num
    FROM (SELECT *, regexp_replace(ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM facts)
),
ranges AS (
    SELECT province, city,
        CAST(split_part(start_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(start_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(start_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(start_ip, '.', 4) AS BIGINT) AS lo,
        CAST(split_part(end_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(end_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(end_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(end_ip, '.', 4) AS BIGINT) AS hi
    FROM ip_ranges
)
SELECT id, ip, ranges.province, ranges.city
FROM ipn LEFT JOIN ranges ON ipn.ip_num BETWEEN ranges.lo AND ranges.hi
