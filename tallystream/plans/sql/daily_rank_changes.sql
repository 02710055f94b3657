-- Each UTC day's twenty most-rated movies by event time and their rank the day before.
WITH {decoded_records}, daily AS (
  SELECT CAST(event_time AS DATE) AS day, movie_id, count(*) AS ratings FROM ordered GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank
  FROM daily QUALIFY rank <= 20
)
SELECT r.day, r.movie_id, r.ratings, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.movie_id = r.movie_id AND p.day = r.day - INTERVAL 1 DAY
