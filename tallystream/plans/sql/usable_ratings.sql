-- Usable ratings ranked in arrival order.
WITH {decoded_records}
SELECT movie_id, rating, event_time, log_partition, log_offset, log_time, arrival_rank FROM ordered
