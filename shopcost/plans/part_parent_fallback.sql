-- DuckDB check of the 'part_parent_fallback' result; runs after the row definitions of costing_rows.sql.
SELECT p.part_no, split_part(p.part_no, '-', 1) AS fallback_parent,
       EXISTS (SELECT 1 FROM routing_bom r WHERE r.part_no = p.part_no AND r.parent_no IS NOT NULL) AS has_route
FROM (SELECT part_no FROM nest_lines UNION SELECT part_no FROM bending_jobs UNION SELECT part_no FROM routing_bom) p
WHERE p.part_no IS NOT NULL
