-- DuckDB check of the 'weekly_meter_charges' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM charges
