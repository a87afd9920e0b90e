-- DuckDB check of the 'weekly_welding_std_minutes' result; runs after the row definitions of costing_rows.sql.
SELECT week_no, CAST(count(*) AS BIGINT) AS rows, CAST(sum(s) AS BIGINT) AS std_minutes
FROM welding_pairs GROUP BY week_no
