-- Per log partition: rows, records, offsets, bad, undated and unusable records, append time span.
WITH {decoded_records}, raw AS (
  SELECT log_partition, count(*) AS rows, count(DISTINCT log_offset) AS records, min(log_offset) AS min_offset,
         max(log_offset) AS max_offset, min(log_time) AS first_log_time, max(log_time) AS last_log_time
  FROM rating_log GROUP BY 1
), bad AS (
  SELECT log_partition, count(*) FILTER (WHERE reason IS NOT NULL) AS bad FROM decoded GROUP BY 1
), dated AS (
  SELECT log_partition, count(*) FILTER (WHERE event_time IS NULL) AS undated,
         count(*) FILTER (WHERE movie_id IS NULL OR rating IS NULL OR event_time IS NULL) AS unusable
  FROM timed GROUP BY 1
)
SELECT log_partition, rows, records, rows - records AS repeated_rows, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS offset_gaps, coalesce(bad, 0) AS bad,
       coalesce(undated, 0) AS undated, coalesce(unusable, 0) AS unusable, first_log_time, last_log_time
FROM raw LEFT JOIN bad USING (log_partition) LEFT JOIN dated USING (log_partition)
