-- DuckDB check of the 'billing_scope' result; runs after the row definitions of costing_rows.sql.
SELECT DISTINCT week_no,
       CAST(CASE (SELECT count(DISTINCT process) FROM ledger) WHEN 3 THEN 1 WHEN 1 THEN 2 END AS INT) AS plant
FROM ledger
