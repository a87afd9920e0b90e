-- DuckDB check of the 'material_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM material
