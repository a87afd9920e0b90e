-- DuckDB check of the 'parent_labour_rollup' result; runs after the row definitions of costing_rows.sql.
SELECT process, parent_no, CAST(count(*) AS BIGINT) AS parts, coalesce(sum(extended_cost), 0) AS cost
FROM (SELECT 'laser' AS process, parent_no, extended_cost FROM laser_ext
      UNION ALL SELECT 'nesting', parent_no, extended_cost FROM nesting_ext
      UNION ALL SELECT 'bending', parent_no, extended_cost FROM bending_ext)
WHERE parent_no IS NOT NULL GROUP BY process, parent_no
