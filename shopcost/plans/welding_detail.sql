-- Productive welding jobs with names and standard minutes.
SELECT k.log_id, k.worker_id, n.worker_name, k.parent_no, k.week_no, k.start_ts, k.end_ts, k.d AS duration_s,
       k.expected_qty, k.done_qty, CAST(s.s AS BIGINT) AS std_minutes, CAST(w.w AS BIGINT) AS week_std_minutes
FROM welding_kept k LEFT JOIN workers n ON k.worker_id = n.worker_id
JOIN (SELECT log_id, sum(s) AS s FROM welding_pairs GROUP BY log_id) s ON k.log_id = s.log_id
JOIN welding_week w ON k.week_no = w.week_no
