-- DuckDB check of the 'nest_program_totals' result; runs after the row definitions of costing_rows.sql.
SELECT program_id, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(nest_qty), 0) AS BIGINT) AS raw_total,
       CAST(CASE WHEN coalesce(sum(nest_qty), 0) >= 1 THEN coalesce(sum(nest_qty), 0) ELSE 1 END AS BIGINT) AS split_total
FROM nest_lines GROUP BY program_id
