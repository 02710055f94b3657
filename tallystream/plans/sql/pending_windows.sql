-- Windows still open at the end of the log, with their partial counts.
WITH {decoded_records}
SELECT movie_id, window_start, window_end, update_count FROM window_counts WHERE NOT closed
