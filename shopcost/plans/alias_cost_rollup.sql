-- DuckDB check of the 'alias_cost_rollup' result; runs after the row definitions of costing_rows.sql.
SELECT e.process, a.alias_no, coalesce(sum(e.extended_cost), 0) AS cost
FROM (SELECT 'laser' AS process, parent_no, extended_cost FROM laser_ext
      UNION ALL SELECT 'nesting', parent_no, extended_cost FROM nesting_ext
      UNION ALL SELECT 'bending', parent_no, extended_cost FROM bending_ext) e
JOIN parent_aliases a ON e.parent_no = a.parent_no
GROUP BY e.process, a.alias_no
