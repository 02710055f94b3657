-- Per log partition: own, borrowed and missing event times and the final partition time.
WITH {decoded_records}
SELECT log_partition, count(*) AS records,
       count(*) FILTER (WHERE has_own_time) AS own_time,
       count(*) FILTER (WHERE NOT coalesce(has_own_time, false) AND event_time IS NOT NULL) AS borrowed,
       count(*) FILTER (WHERE event_time IS NULL) AS undated,
       max(event_time) FILTER (WHERE has_own_time) AS partition_time,
       min(log_offset) FILTER (WHERE has_own_time) AS first_dated_offset
FROM timed GROUP BY log_partition
