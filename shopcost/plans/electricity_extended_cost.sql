-- DuckDB check of the 'electricity_extended_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM power_ext
