-- The latest summary record per key; a null value deletes the key.
WITH {stored_summaries}
SELECT movie_id, rating_count, rating_sum, rating_avg, movie_name, log_time FROM compacted
