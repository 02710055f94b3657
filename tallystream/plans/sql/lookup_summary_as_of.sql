-- Each by-id lookup answered with the ratings appended by the time it arrived.
WITH {decoded_records}, parsed AS (
  SELECT request_id, requested_at,
         CASE WHEN regexp_full_match(path, '/movie/getAverageRating/-?[0-9]+')
              THEN try_cast(regexp_extract(path, '/movie/getAverageRating/(-?[0-9]+)', 1) AS BIGINT) END AS movie_id
  FROM lookup_requests
)
SELECT p.request_id, p.movie_id, p.requested_at, count(*) AS rating_count, sum(u.rating) AS rating_sum,
       sum(u.rating) / count(*) AS rating_avg, t.movie_name
FROM parsed p JOIN usable u ON u.movie_id = p.movie_id AND u.log_time <= p.requested_at
LEFT JOIN titles t ON t.movie_id = p.movie_id
GROUP BY p.request_id, p.movie_id, p.requested_at, t.movie_name
