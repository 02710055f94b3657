-- Per log partition, the five most-rated movies and their share of its usable ratings.
WITH {decoded_records}, counts AS (
  SELECT log_partition, movie_id, count(*) AS ratings FROM usable GROUP BY ALL
)
SELECT log_partition,
       CAST(row_number() OVER (PARTITION BY log_partition ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, ratings, ratings / sum(ratings) OVER (PARTITION BY log_partition) AS share
FROM counts QUALIFY rank <= 5
