-- DuckDB check of the 'welding_unit_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM welding_unit
