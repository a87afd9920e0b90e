-- DuckDB check of the 'job_weeks' result; runs after the row definitions of costing_rows.sql.
SELECT process, log_id, CAST(strftime(start_ts, '%U') AS INT) + 1 AS week_no,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 / 60 AS minutes,
       coalesce(CASE WHEN process = 'welding'
                     THEN end_ts BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
                     ELSE start_ts >= TIMESTAMP '2025-01-01 00:00:00' AND end_ts <= TIMESTAMP '2025-12-31 23:59:59'
                END, false) AS kept
FROM (SELECT 'laser' AS process, log_id, start_ts, end_ts FROM laser_jobs
      UNION ALL SELECT 'bending', log_id, start_ts, end_ts FROM bending_jobs
      UNION ALL SELECT 'welding', log_id, start_ts, end_ts FROM welding_jobs)
