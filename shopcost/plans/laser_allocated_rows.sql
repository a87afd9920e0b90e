-- DuckDB check of the 'laser_allocated_rows' result; runs after the row definitions of costing_rows.sql.
SELECT log_id, part_no, parent_no, any_value(week_no) AS week_no, CAST(sum(q) AS BIGINT) AS qty,
       sum(allocated_s) AS allocated_s, coalesce(sum(cost), 0) AS allocated_cost
FROM laser_rows GROUP BY log_id, part_no, parent_no
