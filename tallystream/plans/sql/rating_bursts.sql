-- Bursts of each movie's ratings separated by at least ten quiet minutes of event time.
WITH {decoded_records}, gaps AS (
  SELECT movie_id, rating, event_time,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY movie_id ORDER BY event_time)
                   >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts
  FROM ordered
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY movie_id ORDER BY event_time
                              ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT movie_id, min(event_time) AS burst_start, max(event_time) + INTERVAL 10 MINUTE AS burst_end,
       count(*) AS ratings, avg(rating) AS rating_avg
FROM numbered GROUP BY movie_id, burst
