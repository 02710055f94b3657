-- Movies with usable ratings but no title row.
WITH {decoded_records}
SELECT movie_id, count(*) AS ratings, min(log_time) AS first_arrival, max(log_time) AS last_arrival
FROM usable WHERE movie_id NOT IN (SELECT movie_id FROM titles)
GROUP BY movie_id
