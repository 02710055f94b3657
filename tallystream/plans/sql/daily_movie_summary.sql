-- Per movie and UTC day of event time: count, sum, average and title.
WITH {decoded_records}
SELECT o.movie_id, CAST(o.event_time AS DATE) AS day, count(*) AS ratings, sum(rating) AS rating_sum,
       sum(rating) / count(*) AS rating_avg, t.movie_name
FROM ordered o LEFT JOIN titles t USING (movie_id)
GROUP BY o.movie_id, CAST(o.event_time AS DATE), t.movie_name
