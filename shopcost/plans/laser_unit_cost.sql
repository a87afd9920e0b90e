-- DuckDB check of the 'laser_unit_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM laser_unit
