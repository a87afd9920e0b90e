-- DuckDB check of the weekly product cost trend: weekly unit costs extended per product unit.
SELECT w.week_no, w.parent_no, CAST(count(DISTINCT w.process) AS BIGINT) AS processes,
       coalesce(sum(CASE WHEN w.process = 'welding' THEN w.unit_cost
                         WHEN r.required_qty > 0 THEN w.unit_cost * r.required_qty
                         ELSE w.unit_cost END), 0) AS labour_cost
FROM (SELECT week_no, process, part_no, parent_no,
             coalesce(sum(cost), 0) / nullif(sum(qty), 0) AS unit_cost
      FROM (SELECT week_no, 'laser' AS process, part_no, parent_no, q AS qty, cost FROM laser_rows
            UNION ALL SELECT week_no, 'nesting', part_no, parent_no, q, nesting_cost FROM laser_rows
            UNION ALL SELECT week_no, 'bending', part_no, parent_no, q, cost FROM bending_rows
            UNION ALL SELECT week_no, 'welding', parent_no, parent_no, done_qty, cost FROM welding_rows)
      WHERE part_no IS NOT NULL AND parent_no IS NOT NULL
      GROUP BY week_no, process, part_no, parent_no) w
LEFT JOIN routing_bom r
  ON w.process <> 'welding' AND w.part_no = r.part_no AND w.parent_no = r.parent_no
 AND r.process_code = CASE WHEN w.process = 'bending' THEN 'MC' ELSE 'MB' END
GROUP BY w.week_no, w.parent_no
