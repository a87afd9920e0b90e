-- DuckDB check of the weekly station load: jobs, busy seconds and share of the process's week.
SELECT process, station, week_no, CAST(count(*) AS BIGINT) AS jobs, sum(d) AS busy_seconds,
       sum(d) / nullif(sum(sum(d)) OVER (PARTITION BY process, week_no), 0) AS share
FROM (SELECT 'laser' AS process, machine AS station, week_no, d FROM laser_kept
      UNION ALL SELECT 'bending', machine, week_no, d FROM bending_kept
      UNION ALL SELECT 'welding', worker_id, week_no, d FROM welding_kept)
GROUP BY process, station, week_no
