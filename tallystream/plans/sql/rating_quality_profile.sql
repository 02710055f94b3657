-- Daily data-quality counts over decoded ratings, by UTC day of append time.
WITH {decoded_records}
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_movie,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE time IS NULL) AS null_time,
       count(*) FILTER (WHERE event_time IS NOT NULL AND NOT coalesce(has_own_time, false)) AS fallback_time,
       count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
       count(*) FILTER (WHERE NOT isnan(rating) AND (rating < 0 OR rating > 10)) AS out_of_range,
       count(*) FILTER (WHERE has_own_time AND time < timezone('UTC', log_time) - INTERVAL 1 HOUR) AS late_payload,
       count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM titles)) AS untitled
FROM timed GROUP BY 1
