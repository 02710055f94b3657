-- Per append day and log partition, the share of usable ratings over a day old on arrival.
WITH {decoded_records}
SELECT CAST(log_time AS DATE) AS day, log_partition, count(*) AS ratings,
  count(*) FILTER (time < log_time - INTERVAL 86400 SECOND) AS late_ratings,
  count(*) FILTER (time < log_time - INTERVAL 86400 SECOND) / count(*) AS late_share
FROM usable GROUP BY 1, 2
