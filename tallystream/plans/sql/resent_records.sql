-- Records whose key and value bytes were appended again at another offset of the same partition.
WITH records AS (
  SELECT DISTINCT log_partition, log_offset, log_time, record_key, record_value
  FROM rating_log WHERE record_value IS NOT NULL
)
SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS copies,
       (epoch_us(max(log_time)) - epoch_us(min(log_time))) / 1e6 AS span_seconds
FROM records
GROUP BY log_partition, record_key, record_value
HAVING count(*) >= 2
