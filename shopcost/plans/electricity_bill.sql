-- DuckDB check of the 'electricity_bill' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM bills
