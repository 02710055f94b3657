-- Per-movie summary of the ratings the table application has not consumed yet.
WITH {decoded_records}, starts AS (
  SELECT log_partition, committed_offset FROM consumer_offsets WHERE group_id = 'avg-table-app'
  QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY committed_at DESC, committed_offset DESC) = 1
)
SELECT u.movie_id, count(*) AS rating_count, sum(rating) AS rating_sum, sum(rating) / count(*) AS rating_avg,
       t.movie_name
FROM usable u LEFT JOIN starts s USING (log_partition) LEFT JOIN titles t USING (movie_id)
WHERE s.committed_offset IS NULL OR u.log_offset >= s.committed_offset
GROUP BY u.movie_id, t.movie_name
