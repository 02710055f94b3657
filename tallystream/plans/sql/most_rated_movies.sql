-- The ten movies with the most usable ratings and their share of all of them.
WITH {decoded_records}, counts AS (
  SELECT movie_id, count(*) AS rating_count FROM usable GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank,
       c.movie_id, t.movie_name, c.rating_count,
       c.rating_count / (SELECT sum(rating_count) FROM counts) AS share
FROM counts c LEFT JOIN titles t USING (movie_id)
ORDER BY rating_count DESC, movie_id LIMIT 10
