-- Each movie's first arrival day, first arrival, ratings that day, and whether it has a title.
WITH {decoded_records}, firsts AS (
  SELECT movie_id, min(log_time) AS first_arrival FROM usable GROUP BY movie_id
)
SELECT f.movie_id, CAST(timezone('UTC', f.first_arrival) AS DATE) AS first_day, f.first_arrival,
       (SELECT count(*) FROM usable u WHERE u.movie_id = f.movie_id
          AND CAST(timezone('UTC', u.log_time) AS DATE) = CAST(timezone('UTC', f.first_arrival) AS DATE))
         AS first_day_ratings,
       f.movie_id IN (SELECT movie_id FROM titles) AS titled
FROM firsts f
