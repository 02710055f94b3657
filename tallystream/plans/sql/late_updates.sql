-- Summary updates left out of the window counts because their window had closed.
WITH {decoded_records}
SELECT log_partition, log_offset, movie_id, update_time, window_start, stream_time FROM placed WHERE late
