WITH nums AS (
    SELECT range_id,
        CAST(split_part(start_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(start_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(start_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(start_ip, '.', 4) AS BIGINT) AS start_num,
        CAST(split_part(end_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(end_ip, '.', 2) AS BIGINT) * 65536
          + CAST(split_part(end_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(end_ip, '.', 4) AS BIGINT) AS end_num
    FROM ip_ranges
)
SELECT range_id, start_num, end_num,
    CAST(CASE WHEN start_num >= 2147483648 THEN start_num - 4294967296 ELSE start_num END AS INTEGER) AS start_signed,
    CAST(start_num // 16777216 AS VARCHAR) || '.' || CAST((start_num // 65536) % 256 AS VARCHAR) || '.'
      || CAST((start_num // 256) % 256 AS VARCHAR) || '.' || CAST(start_num % 256 AS VARCHAR) AS back
FROM nums
