-- DuckDB check of the 'weekly_meter_usage' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM meter_weekly
