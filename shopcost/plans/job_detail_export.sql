-- DuckDB check of the job detail export: kept rows of each log with week, duration and item.
SELECT 'laser' AS process, log_id, week_no, start_ts, end_ts, d AS duration_s, program_id AS item, done_qty
FROM laser_kept
UNION ALL SELECT 'bending', log_id, week_no, start_ts, end_ts, d, part_no, done_qty FROM bending_kept
UNION ALL SELECT 'welding', log_id, week_no, start_ts, end_ts, d, parent_no, done_qty FROM welding_kept
