-- Stored summaries with a zero count or an average that disagrees with sum / count.
WITH {stored_summaries}, checked AS (
  SELECT *, CASE WHEN rating_count <> 0 THEN rating_sum / rating_count END AS expected_avg FROM compacted
)
SELECT movie_id, rating_count, rating_sum, rating_avg, expected_avg,
       CASE WHEN rating_count = 0 THEN 'zero_count' ELSE 'stale_average' END AS issue
FROM checked
WHERE rating_count = 0
   OR (isnan(rating_avg) <> isnan(expected_avg))
   OR (NOT isnan(rating_avg) AND NOT isnan(expected_avg) AND abs(rating_avg - expected_avg) > 1e-9 * abs(expected_avg))
