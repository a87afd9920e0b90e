-- DuckDB check of the 'electricity_allocation' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM power_alloc
