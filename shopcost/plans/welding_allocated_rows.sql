-- DuckDB check of the 'welding_allocated_rows' result; runs after the row definitions of costing_rows.sql.
SELECT log_id, any_value(parent_no) AS parent_no, any_value(week_no) AS week_no,
       any_value(done_qty) AS done_qty, CAST(sum(s) AS BIGINT) AS std_minutes,
       coalesce(sum(cost), 0) AS allocated_cost
FROM welding_rows GROUP BY log_id
