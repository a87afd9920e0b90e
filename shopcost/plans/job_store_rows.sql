-- DuckDB check of the job store: every row of the three logs in one shape, values unchanged.
WITH store AS (
  SELECT 'laser' AS process, log_id, machine AS station, program_id AS item, start_ts, end_ts,
         done_qty, bad_qty AS other_qty FROM laser_jobs
  UNION ALL
  SELECT 'bending', log_id, machine, part_no, start_ts, end_ts, done_qty, bad_qty FROM bending_jobs
  UNION ALL
  SELECT 'welding', log_id, worker_id, parent_no, start_ts, end_ts, done_qty, expected_qty
  FROM welding_jobs)
SELECT process, log_id, station, item, start_ts, end_ts, done_qty, other_qty,
       CAST(strftime(start_ts, '%U') AS INT) + 1 AS week_no
FROM store
