-- DuckDB check of the 'bending_allocated_rows' result; runs after the row definitions of costing_rows.sql.
SELECT log_id, parent_no, any_value(part_no) AS part_no, any_value(week_no) AS week_no,
       any_value(d) AS duration_s, CAST(sum(q) AS BIGINT) AS qty, coalesce(sum(cost), 0) AS allocated_cost
FROM bending_rows GROUP BY log_id, parent_no
