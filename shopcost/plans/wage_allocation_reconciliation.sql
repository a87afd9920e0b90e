-- DuckDB check of the wage reconciliation: weekly pool against the cost allocated to rows.
SELECT k.process, k.week_no, p.pool, coalesce(a.allocated, 0) AS allocated,
       coalesce(a.allocated, 0) - p.pool AS excess
FROM (SELECT DISTINCT 'laser' AS process, week_no FROM laser_kept
      UNION ALL SELECT DISTINCT 'nesting', week_no FROM laser_kept
      UNION ALL SELECT DISTINCT 'bending', week_no FROM bending_kept
      UNION ALL SELECT DISTINCT 'welding', week_no FROM welding_kept) k
LEFT JOIN (SELECT 'laser' AS process, week_no, laser_wage AS pool FROM pools
           UNION ALL SELECT 'nesting', week_no, nesting_wage FROM pools
           UNION ALL SELECT 'bending', week_no, bending_wage FROM pools
           UNION ALL SELECT 'welding', week_no, welding_wage FROM pools) p
  ON k.process = p.process AND k.week_no = p.week_no
LEFT JOIN (SELECT 'laser' AS process, week_no, sum(cost) AS allocated FROM laser_rows GROUP BY week_no
           UNION ALL SELECT 'nesting', week_no, sum(nesting_cost) FROM laser_rows GROUP BY week_no
           UNION ALL SELECT 'bending', week_no, sum(cost) FROM bending_rows GROUP BY week_no
           UNION ALL SELECT 'welding', week_no, sum(cost) FROM welding_rows GROUP BY week_no) a
  ON k.process = a.process AND k.week_no = a.week_no
