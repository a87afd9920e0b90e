-- DuckDB check of job-log validation: one row per (process, log_id, reason) a row meets.
WITH flags AS (
  SELECT 'laser' AS process, log_id, start_ts, end_ts, done_qty,
         program_id IS NOT NULL
           AND program_id IN (SELECT program_id FROM nest_lines WHERE program_id IS NOT NULL) AS known,
         coalesce(start_ts >= TIMESTAMP '2025-01-01 00:00:00'
                  AND end_ts <= TIMESTAMP '2025-12-31 23:59:59', false) AS kept,
         min(log_id) OVER (PARTITION BY machine, program_id, start_ts, end_ts, done_qty, bad_qty) AS first_id
  FROM laser_jobs
  UNION ALL
  SELECT 'bending', log_id, start_ts, end_ts, done_qty,
         part_no IS NOT NULL
           AND part_no IN (SELECT part_no FROM routing_bom WHERE part_no IS NOT NULL),
         coalesce(start_ts >= TIMESTAMP '2025-01-01 00:00:00'
                  AND end_ts <= TIMESTAMP '2025-12-31 23:59:59', false),
         min(log_id) OVER (PARTITION BY machine, part_no, start_ts, end_ts, done_qty, bad_qty)
  FROM bending_jobs
  UNION ALL
  SELECT 'welding', log_id, start_ts, end_ts, done_qty,
         parent_no IS NOT NULL
           AND parent_no IN (SELECT parent_no FROM routing_bom WHERE parent_no IS NOT NULL
                             UNION SELECT parent_no FROM material_bom WHERE parent_no IS NOT NULL),
         coalesce(end_ts BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59', false),
         min(log_id) OVER (PARTITION BY worker_id, parent_no, start_ts, end_ts, expected_qty, done_qty)
  FROM welding_jobs)
SELECT process, log_id, 'open' AS reason FROM flags WHERE end_ts IS NULL
UNION ALL SELECT process, log_id, 'negative' FROM flags WHERE end_ts < start_ts
UNION ALL SELECT process, log_id, 'long' FROM flags
  WHERE (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 > 86400
UNION ALL SELECT process, log_id, 'quantity' FROM flags WHERE done_qty IS NULL OR done_qty < 0
UNION ALL SELECT process, log_id, 'unknown' FROM flags WHERE NOT known
UNION ALL SELECT process, log_id, 'repeat' FROM flags WHERE log_id > first_id
UNION ALL SELECT process, log_id, 'outside' FROM flags WHERE NOT kept
