-- Per movie, count and average in one-hour windows starting every 15 minutes.
WITH {decoded_records}, hops AS (
  SELECT movie_id, rating,
         make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 900000000 - k * 900000000) AS window_start
  FROM ordered, (SELECT unnest(range(0, 4)) AS k)
)
SELECT movie_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS ratings,
       avg(rating) AS rating_avg
FROM hops GROUP BY movie_id, window_start
