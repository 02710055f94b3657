-- Closed 20-second windows of ratings placed by their own event time.
WITH {decoded_records}, placed_by_event AS (
  SELECT movie_id, stream_time,
         make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 20000000) AS window_start
  FROM ordered
), kept AS (
  SELECT * FROM placed_by_event
  WHERE epoch_us(window_start) + 20000000 + 86380000000 > epoch_us(stream_time)
)
SELECT movie_id, window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS ratings
FROM kept
GROUP BY movie_id, window_start
HAVING epoch_us(window_start) + 20000000 + 86380000000 <= (SELECT epoch_us(max(stream_time)) FROM ordered)
