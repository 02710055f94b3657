-- Closed 20-second windows of summary updates per movie.
WITH {decoded_records}
SELECT movie_id, window_start, window_end, update_count FROM window_counts WHERE closed
