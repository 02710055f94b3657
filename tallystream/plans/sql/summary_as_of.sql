-- The per-movie table from the records appended by 2026-05-15 00:00:00 UTC.
WITH {decoded_records}
SELECT u.movie_id, count(*) AS rating_count, sum(rating) AS rating_sum,
       sum(rating) / count(*) AS rating_avg, t.movie_name
FROM usable u LEFT JOIN titles t USING (movie_id)
WHERE u.log_time <= TIMESTAMPTZ '2026-05-15 00:00:00+00'
GROUP BY u.movie_id, t.movie_name
