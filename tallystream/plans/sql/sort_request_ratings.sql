-- Send order inside each publish request: movie id ascending, nulls last, then seq.
SELECT request_id, seq, movie_id,
       CAST(row_number() OVER (PARTITION BY request_id
                               ORDER BY movie_id ASC NULLS LAST, seq) AS INTEGER) AS position
FROM rating_requests
