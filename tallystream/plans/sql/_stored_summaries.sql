-- Every summary_records row decoded with a status, and the latest state per key.
summary_texts AS (
  SELECT *, decode(record_value) AS v FROM summary_records
), summary_objects AS (
  SELECT *, CASE WHEN record_value IS NOT NULL AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS obj
  FROM summary_texts
), summary_fields AS (
  SELECT *,
    CASE WHEN obj AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(v, '$.count') AS BIGINT) END AS c,
    CASE WHEN obj AND json_type(v, '$.sum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(v, '$.sum') AS DOUBLE)
         WHEN obj AND json_type(v, '$.sum') = 'VARCHAR' THEN try_cast(json_extract_string(v, '$.sum') AS DOUBLE)
    END AS s,
    CASE WHEN obj AND json_type(v, '$.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(v, '$.average') AS DOUBLE)
         WHEN obj AND json_type(v, '$.average') = 'VARCHAR' THEN try_cast(json_extract_string(v, '$.average') AS DOUBLE)
    END AS a,
    CASE WHEN obj THEN try_cast(json_extract_string(v, '$.movieId') AS BIGINT) END AS mid,
    CASE WHEN obj THEN json_extract_string(v, '$.movieName') END AS mname,
    CASE WHEN octet_length(record_key) = 8
         THEN CAST(CAST(('0x' || hex(record_key))::UBIGINT AS HUGEINT)
                   - CASE WHEN ('0x' || hex(record_key))::UBIGINT >= 9223372036854775808
                          THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)
    END AS key_movie_id
  FROM summary_objects
), summaries AS (
  SELECT log_partition, log_offset, log_time, key_movie_id,
    CASE WHEN record_value IS NULL THEN 'null_value'
         WHEN obj AND c IS NOT NULL AND s IS NOT NULL AND a IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
    mid, c, s, a, mname
  FROM summary_fields
), latest_summaries AS (
  SELECT * FROM summaries
  WHERE key_movie_id IS NOT NULL AND status IN ('ok', 'null_value')
  QUALIFY row_number() OVER (PARTITION BY key_movie_id ORDER BY log_partition DESC, log_offset DESC) = 1
), compacted AS (
  SELECT key_movie_id AS movie_id, c AS rating_count, s AS rating_sum, a AS rating_avg, mname AS movie_name,
         log_time
  FROM latest_summaries WHERE status = 'ok'
), new_summary AS (
  SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum FROM usable GROUP BY movie_id
), merged AS (
  SELECT movie_id, sum(rating_count) AS rating_count, sum(rating_sum) AS rating_sum FROM (
    SELECT movie_id, rating_count, rating_sum FROM compacted
    UNION ALL SELECT movie_id, rating_count, rating_sum FROM new_summary) GROUP BY movie_id
)
