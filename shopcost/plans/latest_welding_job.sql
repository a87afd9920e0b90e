-- DuckDB check of the 'latest_welding_job' result; runs after the row definitions of costing_rows.sql.
SELECT log_id, parent_no, start_ts, week_no FROM welding_kept
ORDER BY start_ts DESC, log_id DESC LIMIT 1
