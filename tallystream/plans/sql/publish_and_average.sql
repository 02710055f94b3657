-- Each movie's totals after every publish request that rates it.
WITH sent AS (
  SELECT *, CASE WHEN sorted THEN row_number() OVER (PARTITION BY request_id ORDER BY movie_id NULLS LAST, seq)
                 ELSE seq + 1 END AS position
  FROM rating_requests
), dated AS (
  SELECT *, count(created_at) OVER (ORDER BY request_id, position ROWS UNBOUNDED PRECEDING) > 0 AS has_time FROM sent
), per_request AS (
  SELECT request_id, movie_id, count(*) AS new_ratings, sum(rating) AS new_sum
  FROM dated WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND has_time GROUP BY 1, 2
)
SELECT request_id, p.movie_id, new_ratings, CAST(sum(new_ratings) OVER m AS BIGINT) AS rating_count,
  sum(new_sum) OVER m AS rating_sum, sum(new_sum) OVER m / sum(new_ratings) OVER m AS rating_avg, movie_name
FROM per_request p LEFT JOIN titles t ON t.movie_id = p.movie_id
WINDOW m AS (PARTITION BY p.movie_id ORDER BY request_id)
