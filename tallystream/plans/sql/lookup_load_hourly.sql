-- Requests and distinct movies per hour of arrival and lookup outcome.
WITH {decoded_records}, movies AS (SELECT DISTINCT movie_id FROM usable), parsed AS (
  SELECT request_id, requested_at, path,
         CASE WHEN regexp_full_match(path, '/movie/getAverageRating/-?[0-9]+')
              THEN try_cast(regexp_extract(path, '/movie/getAverageRating/(-?[0-9]+)', 1) AS BIGINT) END AS movie_id
  FROM lookup_requests
), outcomes AS (
  SELECT requested_at,
         CASE WHEN path = '/movie/getAllAverageRating' THEN 'all'
              WHEN movie_id IS NULL THEN 'malformed'
              WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'found' ELSE 'not_found' END AS outcome,
         CASE WHEN path <> '/movie/getAllAverageRating' THEN movie_id END AS movie_id
  FROM parsed
)
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start, outcome, count(*) AS requests,
       count(DISTINCT movie_id) AS movies
FROM outcomes GROUP BY ALL
