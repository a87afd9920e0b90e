-- DuckDB check of the 'material_line_costs' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM material_lines
