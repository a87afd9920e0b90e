-- DuckDB check of the 'weekly_job_seconds' result; runs after the row definitions of costing_rows.sql.
SELECT process, week_no, CAST(count(*) AS BIGINT) AS jobs, sum(d) AS job_seconds
FROM (SELECT 'laser' AS process, week_no, d FROM laser_kept
      UNION ALL SELECT 'bending', week_no, d FROM bending_kept
      UNION ALL SELECT 'welding', week_no, d FROM welding_kept)
GROUP BY process, week_no
