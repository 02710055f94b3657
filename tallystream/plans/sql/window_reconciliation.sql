-- Per movie: summary updates against closed and open window counts and late updates.
WITH {decoded_records}, per_movie AS (
  SELECT movie_id, count(*) AS updates, count(*) FILTER (WHERE late) AS late FROM placed GROUP BY movie_id
), per_window AS (
  SELECT movie_id, sum(update_count) FILTER (WHERE closed) AS closed,
         sum(update_count) FILTER (WHERE NOT closed) AS pending
  FROM window_counts GROUP BY movie_id
)
SELECT m.movie_id, m.updates, CAST(coalesce(w.closed, 0) AS BIGINT) AS closed,
       CAST(coalesce(w.pending, 0) AS BIGINT) AS pending, m.late,
       m.updates = coalesce(w.closed, 0) + coalesce(w.pending, 0) + m.late AS balanced
FROM per_movie m LEFT JOIN per_window w USING (movie_id)
