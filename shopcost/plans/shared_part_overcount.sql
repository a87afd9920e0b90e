-- DuckDB check of the 'shared_part_overcount' result; runs after the row definitions of costing_rows.sql.
SELECT process, part_no, CAST(count(*) AS BIGINT) AS parents, sum(allocated_cost) AS counted_cost,
       max(allocated_cost) AS single_cost, sum(allocated_cost) - max(allocated_cost) AS overcount
FROM (SELECT 'laser' AS process, * FROM laser_unit UNION ALL SELECT 'bending', * FROM bending_unit)
WHERE parent_no <> 'None' AND part_no <> 'None'
GROUP BY process, part_no HAVING count(DISTINCT parent_no) >= 2
