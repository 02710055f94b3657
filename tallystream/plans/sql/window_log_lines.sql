-- One audit line per closed window.
WITH {decoded_records}
SELECT movie_id, window_start,
       'After Tumbling Window Suppressed Movie Rating Id [' || movie_id || '@' || epoch_ms(window_start) || '/'
       || epoch_ms(window_end) || '], Average Rating:' || update_count AS line
FROM window_counts WHERE closed
