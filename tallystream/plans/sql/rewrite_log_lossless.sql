-- Every good record with its time moved to the half day nearer to the append time.
WITH {decoded_records}, halves AS (
  SELECT *, v IS NOT NULL AND regexp_matches(coalesce(json_extract_string(v, '$.time'), ''), ' (0?[1-9]|1[0-2]):')
    AND abs(epoch_us(log_time) - epoch_us(time) - 43200000000) < abs(epoch_us(log_time) - epoch_us(time)) AS moved
  FROM good
)
SELECT log_partition, log_offset, movie_id, coalesce(moved, false) AS shifted,
  CASE WHEN moved THEN time + INTERVAL 12 HOUR ELSE time END AS time
FROM halves
