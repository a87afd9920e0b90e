-- DuckDB check of the 'electricity_unit_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM power_unit
