-- Repeated, backward and beyond-the-end offset commits per group and partition.
WITH distinct_commits AS (
  SELECT group_id, log_partition, committed_offset, committed_at, count(*) AS n
  FROM consumer_offsets GROUP BY ALL
), ordered AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, log_partition
                                        ORDER BY committed_at, committed_offset) AS prev
  FROM distinct_commits
), ends AS (
  SELECT log_partition, max(log_offset) + 1 AS end_offset FROM rating_log GROUP BY 1
)
SELECT group_id, log_partition, count(*) AS commits,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE committed_offset < prev) AS backwards,
       count(*) FILTER (WHERE committed_offset > end_offset) AS beyond_end,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM ordered LEFT JOIN ends USING (log_partition)
GROUP BY group_id, log_partition
