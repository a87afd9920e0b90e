-- DuckDB check of the 'unattributed_laser_cost' result; runs after the row definitions of costing_rows.sql.
SELECT week_no, CAST(count(DISTINCT CASE WHEN part_no = 'None' THEN log_id END) AS BIGINT) AS runs,
       coalesce(sum(CASE WHEN part_no = 'None' THEN cost END), 0) AS none_cost,
       coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(CASE WHEN part_no = 'None' THEN cost END), 0) / nullif(coalesce(sum(cost), 0), 0) AS share
FROM laser_rows GROUP BY week_no
