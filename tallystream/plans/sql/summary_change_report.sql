-- How each movie's count and average moved from the stored to the merged table.
WITH {decoded_records}, {stored_summaries}
SELECT coalesce(o.movie_id, m.movie_id) AS movie_id, o.rating_count AS old_count, o.rating_avg AS old_avg,
       CAST(m.rating_count AS BIGINT) AS new_count,
       CASE WHEN m.rating_count <> 0 THEN m.rating_sum / m.rating_count END AS new_avg,
       CAST(m.rating_count - coalesce(o.rating_count, 0) AS BIGINT) AS added,
       CASE WHEN o.movie_id IS NULL THEN 'new'
            WHEN m.rating_count - coalesce(o.rating_count, 0) = 0 THEN 'unchanged' ELSE 'updated' END AS status
FROM compacted o FULL JOIN merged m USING (movie_id)
