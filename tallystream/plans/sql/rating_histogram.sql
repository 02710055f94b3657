-- Ratings per movie and whole-number bucket; NaN and out-of-range ratings in a null bucket.
WITH {decoded_records}
SELECT movie_id,
       CASE WHEN NOT isnan(rating) AND rating >= 0 AND rating <= 10 THEN CAST(floor(rating) AS INTEGER) END AS bucket,
       count(*) AS ratings
FROM usable GROUP BY ALL
