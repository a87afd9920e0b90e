-- DuckDB check of the 'cost_sheet' result; runs after the row definitions of costing_rows.sql.
SELECT m.parent_no, m.parent_category, m.material_cost,
       (SELECT coalesce(sum(e.extended_cost), 0) FROM laser_ext e WHERE e.parent_no = m.parent_no
        HAVING count(*) > 0) AS laser_cost,
       (SELECT coalesce(sum(e.extended_cost), 0) FROM laser_ext e JOIN parent_aliases a ON e.parent_no = a.parent_no
        WHERE a.alias_no = m.parent_no HAVING count(*) > 0) AS laser_alias_cost,
       (SELECT coalesce(sum(e.extended_cost), 0) FROM bending_ext e WHERE e.parent_no = m.parent_no
        HAVING count(*) > 0) AS bending_cost,
       (SELECT coalesce(sum(e.extended_cost), 0) FROM bending_ext e JOIN parent_aliases a ON e.parent_no = a.parent_no
        WHERE a.alias_no = m.parent_no HAVING count(*) > 0) AS bending_alias_cost
FROM material m
