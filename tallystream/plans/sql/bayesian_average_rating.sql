-- Movies ranked by an average pulled toward the mean of all usable ratings (prior weight 25).
WITH {decoded_records}, summary AS (
  SELECT u.movie_id, t.movie_name, count(*) AS rating_count, sum(rating) AS rating_sum,
         sum(rating) / count(*) AS rating_avg
  FROM usable u LEFT JOIN titles t USING (movie_id) GROUP BY u.movie_id, t.movie_name
), prior AS (
  SELECT avg(rating) AS c FROM usable WHERE NOT isnan(rating)
), scored AS (
  SELECT s.*, ((SELECT c FROM prior) * 25 + rating_sum) / (25 + rating_count) AS score
  FROM summary s WHERE NOT isnan(rating_avg)
)
SELECT movie_id, movie_name, rating_count, rating_avg, score,
       row_number() OVER (ORDER BY score DESC, movie_id) AS rank
FROM scored
