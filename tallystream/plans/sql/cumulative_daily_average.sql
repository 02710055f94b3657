-- Each movie's all-time values at the end of every UTC arrival day from its first.
WITH {decoded_records}, daily AS (
  SELECT movie_id, CAST(timezone('UTC', log_time) AS DATE) AS day, count(*) AS n, sum(rating) AS s
  FROM usable GROUP BY ALL
), bounds AS (
  SELECT movie_id, min(day) AS first_day FROM daily GROUP BY movie_id
), grid AS (
  SELECT movie_id, CAST(unnest(generate_series(first_day,
         (SELECT max(CAST(timezone('UTC', log_time) AS DATE)) FROM rating_log), INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds
), dense AS (
  SELECT g.movie_id, g.day, coalesce(d.n, 0) AS n, d.s FROM grid g LEFT JOIN daily d USING (movie_id, day)
)
SELECT movie_id, day,
       CAST(sum(n) OVER w AS BIGINT) AS rating_count, sum(s) OVER w AS rating_sum,
       sum(s) OVER w / sum(n) OVER w AS rating_avg, CAST(n AS BIGINT) AS new_ratings
FROM dense
WINDOW w AS (PARTITION BY movie_id ORDER BY day ROWS UNBOUNDED PRECEDING)
