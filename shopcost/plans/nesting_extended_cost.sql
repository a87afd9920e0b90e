-- DuckDB check of the 'nesting_extended_cost' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM nesting_ext
