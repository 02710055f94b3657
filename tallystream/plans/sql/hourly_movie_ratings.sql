-- Per movie and one-hour tumbling window of event time: count, sum, average and title.
WITH {decoded_records}, hourly AS (
  SELECT movie_id, date_trunc('hour', event_time) AS window_start, count(*) AS ratings, sum(rating) AS rating_sum
  FROM ordered GROUP BY ALL
)
SELECT h.movie_id, h.window_start, h.window_start + INTERVAL 1 HOUR AS window_end, h.ratings, h.rating_sum,
       h.rating_sum / h.ratings AS rating_avg, t.movie_name
FROM hourly h LEFT JOIN titles t USING (movie_id)
