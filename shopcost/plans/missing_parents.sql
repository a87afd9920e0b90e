-- DuckDB check of the 'missing_parents' result; runs after the row definitions of costing_rows.sql.
SELECT parent_no FROM (SELECT parent_no FROM laser_unit UNION SELECT parent_no FROM bending_unit)
WHERE parent_no IS NOT NULL AND parent_no NOT IN (SELECT parent_no FROM material)
