-- Exported summary records as typed rows with a status.
WITH {stored_summaries}
SELECT log_partition, log_offset, log_time, key_movie_id, status,
       CASE WHEN status = 'ok' THEN mid END AS movie_id, CASE WHEN status = 'ok' THEN c END AS rating_count,
       CASE WHEN status = 'ok' THEN s END AS rating_sum, CASE WHEN status = 'ok' THEN a END AS rating_avg,
       CASE WHEN status = 'ok' THEN mname END AS movie_name
FROM summaries
