-- Creation times that change when written with the 12-hour wire format and read back.
WITH texts AS (
  SELECT request_id, seq, created_at,
         strftime(timezone('UTC', created_at), '%d-%m-%Y %I:%M:%S') AS wire
  FROM rating_requests WHERE created_at IS NOT NULL
), back AS (
  SELECT *, strptime(replace(wire, ' 12:', ' 00:'), '%d-%m-%Y %H:%M:%S') AS read_back,
         date_trunc('second', timezone('UTC', created_at)) AS truncated
  FROM texts
)
SELECT request_id, seq, created_at, read_back,
       CAST((epoch(read_back) - epoch(truncated)) / 3600 AS INTEGER) AS shift_hours
FROM back WHERE read_back <> truncated
