-- DuckDB check of the 'activity_ledger' result; runs after the row definitions of costing_rows.sql.
SELECT process, week_no, part_no, parent_no, CAST(qty AS BIGINT) AS qty, minutes FROM ledger
