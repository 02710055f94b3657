-- Undecodable records with the first reason that applies.
WITH {decoded_records}
SELECT log_partition, log_offset, log_time, reason, v AS raw_value FROM decoded WHERE reason IS NOT NULL
