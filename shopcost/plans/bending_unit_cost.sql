-- DuckDB check of the 'bending_unit_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM bending_unit
