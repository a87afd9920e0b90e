-- DuckDB check of the 'weekly_cost_run' result; runs after the row definitions of costing_rows.sql.
SELECT week_no, process, part_no, parent_no, CAST(sum(qty) AS BIGINT) AS qty,
       coalesce(sum(cost), 0) AS allocated_cost, coalesce(sum(cost), 0) / nullif(sum(qty), 0) AS unit_cost
FROM (SELECT week_no, 'laser' AS process, part_no, parent_no, q AS qty, cost FROM laser_rows
      UNION ALL SELECT week_no, 'nesting', part_no, parent_no, q, nesting_cost FROM laser_rows
      UNION ALL SELECT week_no, 'bending', part_no, parent_no, q, cost FROM bending_rows
      UNION ALL SELECT week_no, 'welding', parent_no, parent_no, done_qty, cost FROM welding_rows)
WHERE part_no IS NOT NULL AND parent_no IS NOT NULL
GROUP BY week_no, process, part_no, parent_no
