-- DuckDB check of the 'weekly_wage_pools' result; runs after the row definitions of costing_rows.sql.
SELECT * FROM pools
