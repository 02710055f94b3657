-- Good records whose key is missing, malformed or names another movie than the payload.
WITH {decoded_records}, keyed AS (
  SELECT log_partition, log_offset, movie_id,
         CASE WHEN octet_length(record_key) = 8
              THEN CAST(CAST(('0x' || hex(record_key))::UBIGINT AS HUGEINT)
                        - CASE WHEN ('0x' || hex(record_key))::UBIGINT >= 9223372036854775808
                               THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)
         END AS key_movie_id,
         record_key
  FROM good WHERE movie_id IS NOT NULL
)
SELECT log_partition, log_offset, movie_id, key_movie_id,
       CASE WHEN record_key IS NULL THEN 'null_key' WHEN octet_length(record_key) <> 8 THEN 'bad_key'
            ELSE 'other_movie' END AS issue
FROM keyed
WHERE record_key IS NULL OR octet_length(record_key) <> 8 OR key_movie_id <> movie_id
