-- Hours with at least 20 ratings and more than three times the mean of the 24 hours before.
WITH {decoded_records}, hourly AS (
  SELECT movie_id, date_trunc('hour', event_time) AS hour_start, count(*) AS ratings
  FROM ordered GROUP BY ALL
), based AS (
  SELECT *, coalesce(sum(ratings) OVER (PARTITION BY movie_id ORDER BY hour_start
            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 24.0 AS baseline
  FROM hourly
)
SELECT movie_id, hour_start, ratings, baseline FROM based WHERE ratings >= 20 AND ratings > 3 * baseline
