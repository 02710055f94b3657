-- How far each group's latest commit is behind the end of each log partition.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, log_partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1
), ends AS (
  SELECT log_partition, max(log_offset) + 1 AS end_offset, max(log_time) AS last_log_time
  FROM rating_log GROUP BY 1
), offsets AS (
  SELECT DISTINCT log_partition, log_offset FROM rating_log
)
SELECT l.group_id, l.log_partition, l.committed_offset, l.committed_at, e.end_offset,
       (SELECT count(*) FROM offsets o
        WHERE o.log_partition = l.log_partition AND o.log_offset >= l.committed_offset) AS lag_records,
       greatest((epoch_us(e.last_log_time) - epoch_us(l.committed_at)) / 1e6, 0) AS lag_seconds
FROM latest l LEFT JOIN ends e USING (log_partition)
