-- The ten best-rated movies among those with at least 50 ratings.
WITH {decoded_records}, summary AS (
  SELECT movie_id, count(*) AS rating_count, sum(rating) / count(*) AS rating_avg
  FROM usable GROUP BY movie_id
), candidates AS (
  SELECT * FROM summary WHERE rating_count >= 50 AND NOT isnan(rating_avg)
)
SELECT CAST(row_number() OVER (ORDER BY rating_avg DESC, rating_count DESC, movie_id) AS INTEGER) AS rank,
       c.movie_id, t.movie_name, c.rating_count, c.rating_avg
FROM candidates c LEFT JOIN titles t USING (movie_id)
ORDER BY rating_avg DESC, rating_count DESC, movie_id LIMIT 10
