-- DuckDB check of the 'parsed_std_times' result; runs after the row definitions of costing_rows.sql.
SELECT parent_no, std_time, CAST(m AS BIGINT) AS std_minutes, valid FROM std
