-- Every distinct record of rating_log, decoded, with the first reason it is bad (null if good).
records AS (
  SELECT DISTINCT log_partition, log_offset, log_time, record_key, record_value FROM rating_log
), texts AS (
  SELECT *, decode(record_value) AS v FROM records
), objects AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object
  FROM texts
), fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(v, '$.movieId') END AS id_t,
    CASE WHEN is_object THEN json_extract_string(v, '$.movieId') END AS id_s,
    CASE WHEN is_object THEN json_type(v, '$.rating') END AS r_t,
    CASE WHEN is_object THEN json_extract_string(v, '$.rating') END AS r_s,
    CASE WHEN is_object THEN json_type(v, '$.time') END AS t_t,
    CASE WHEN is_object THEN json_extract_string(v, '$.time') END AS t_s,
    CASE WHEN is_object THEN json_extract_string(v, '$.movie') END AS movie
  FROM objects
), typed AS (
  SELECT *,
    CASE WHEN id_t IN ('BIGINT', 'UBIGINT') THEN try_cast(id_s AS BIGINT)
         WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '-?[0-9]+') THEN try_cast(id_s AS BIGINT)
    END AS movie_id,
    CASE WHEN r_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(r_s AS DOUBLE)
         WHEN r_t = 'VARCHAR' THEN try_cast(r_s AS DOUBLE)
    END AS rating,
    CASE WHEN t_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN epoch_ms(CAST(floor(CAST(t_s AS DOUBLE)) AS BIGINT))
         WHEN t_t = 'VARCHAR' AND regexp_full_match(t_s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              AND CAST(split_part(split_part(t_s, ' ', 2), ':', 1) AS INTEGER) <= 23
              AND CAST(split_part(split_part(t_s, ' ', 2), ':', 2) AS INTEGER) <= 59
              AND CAST(split_part(split_part(t_s, ' ', 2), ':', 3) AS INTEGER) <= 59
         THEN try(make_timestamp(
              CAST(split_part(split_part(t_s, ' ', 1), '-', 3) AS BIGINT),
              CAST(split_part(split_part(t_s, ' ', 1), '-', 2) AS BIGINT),
              CAST(split_part(split_part(t_s, ' ', 1), '-', 1) AS BIGINT),
              CAST(CASE WHEN CAST(split_part(split_part(t_s, ' ', 2), ':', 1) AS INTEGER) = 12 THEN 0
                        ELSE CAST(split_part(split_part(t_s, ' ', 2), ':', 1) AS INTEGER) END AS BIGINT),
              CAST(split_part(split_part(t_s, ' ', 2), ':', 2) AS BIGINT),
              CAST(split_part(split_part(t_s, ' ', 2), ':', 3) AS DOUBLE)))
    END AS time
  FROM fields
), decoded AS (
  SELECT log_partition, log_offset, log_time, record_key, movie_id, rating, movie, time, v,
    CASE WHEN record_value IS NULL THEN 'null_value'
         WHEN regexp_full_match(v, '[ \t\n\r\f\x0B]*') THEN 'empty'
         WHEN NOT is_object THEN 'not_object'
         WHEN id_t IS NOT NULL AND id_t <> 'NULL' AND movie_id IS NULL THEN 'bad_movie_id'
         WHEN r_t IS NOT NULL AND r_t <> 'NULL' AND rating IS NULL THEN 'bad_rating'
         WHEN t_t IS NOT NULL AND t_t <> 'NULL' AND time IS NULL THEN 'bad_time'
    END AS reason
  FROM typed
), good AS (
  SELECT * FROM decoded WHERE reason IS NULL
), first_dated AS (
  SELECT log_partition, min(log_offset) AS first_offset FROM good
  WHERE time >= TIMESTAMP '1970-01-01' GROUP BY 1
), usable AS (
  SELECT g.* FROM good g LEFT JOIN first_dated f USING (log_partition)
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    AND (time >= TIMESTAMP '1970-01-01' OR log_offset > f.first_offset)
), timed AS (
  SELECT *, time >= TIMESTAMP '1970-01-01' AS has_own_time,
    coalesce(CASE WHEN time >= TIMESTAMP '1970-01-01' THEN time END,
             max(CASE WHEN time >= TIMESTAMP '1970-01-01' THEN time END) OVER (
               PARTITION BY log_partition ORDER BY log_offset ROWS UNBOUNDED PRECEDING)) AS event_time
  FROM good
), ordered AS (
  SELECT *,
    row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS arrival_rank,
    max(event_time) OVER (ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING) AS stream_time
  FROM timed
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND event_time IS NOT NULL
), changelog AS (
  SELECT log_partition, log_offset, arrival_rank, movie_id, event_time, stream_time,
    count(*) OVER m AS rating_count, sum(rating) OVER m AS rating_sum,
    max(event_time) OVER m AS update_time
  FROM ordered
  WINDOW m AS (PARTITION BY movie_id ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING)
), placed AS (
  SELECT *,
    make_timestamp(epoch_us(update_time) - epoch_us(update_time) % 20000000) AS window_start,
    epoch_us(update_time) - epoch_us(update_time) % 20000000 + 20000000 + 86380000000
      <= epoch_us(stream_time) AS late
  FROM changelog
), window_counts AS (
  SELECT movie_id, window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS update_count,
    epoch_us(window_start) + 20000000 + 86380000000 <= (SELECT epoch_us(max(stream_time)) FROM changelog) AS closed
  FROM placed WHERE NOT late GROUP BY movie_id, window_start
)
