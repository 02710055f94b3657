-- Every movie's current summary as a key and a value struct.
WITH {decoded_records}, summary AS (
  SELECT u.movie_id, count(*) AS rating_count, sum(rating) AS rating_sum, sum(rating) / count(*) AS rating_avg,
         t.movie_name
  FROM usable u LEFT JOIN titles t USING (movie_id) GROUP BY u.movie_id, t.movie_name
)
SELECT movie_id AS key,
       {'movieId': movie_id, 'count': rating_count, 'sum': rating_sum, 'average': rating_avg,
        'movieName': movie_name} AS value
FROM summary
