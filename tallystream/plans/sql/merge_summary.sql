-- Stored summaries plus the rating log's ratings, with the stored title list.
WITH {decoded_records}, {stored_summaries}
SELECT m.movie_id, CAST(m.rating_count AS BIGINT) AS rating_count, m.rating_sum,
       CASE WHEN m.rating_count <> 0 THEN m.rating_sum / m.rating_count END AS rating_avg, t.movie_name
FROM merged m LEFT JOIN titles t USING (movie_id)
