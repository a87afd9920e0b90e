-- DuckDB check of the total product cost: every computed cost of one unit and their sum.
SELECT *, coalesce(material_cost, 0) + coalesce(nesting_cost, 0) + coalesce(laser_cost, 0)
          + coalesce(bending_cost, 0) + coalesce(welding_cost, 0) + coalesce(electricity_cost, 0)
          AS total_cost
FROM (
  SELECT m.parent_no, m.parent_category, m.material_cost,
         (SELECT coalesce(sum(e.extended_cost), 0) FROM nesting_ext e WHERE e.parent_no = m.parent_no
          HAVING count(*) > 0) AS nesting_cost,
         (SELECT coalesce(sum(e.extended_cost), 0) FROM laser_ext e WHERE e.parent_no = m.parent_no
          HAVING count(*) > 0) AS laser_cost,
         (SELECT coalesce(sum(e.extended_cost), 0) FROM bending_ext e WHERE e.parent_no = m.parent_no
          HAVING count(*) > 0) AS bending_cost,
         (SELECT w.unit_cost FROM welding_unit w WHERE w.parent_no = m.parent_no) AS welding_cost,
         (SELECT coalesce(sum(x.v), 0)
          FROM (SELECT parent_no, extended_cost AS v FROM power_ext
                UNION ALL SELECT parent_no, unit_cost FROM power_unit WHERE process = 'welding') x
          WHERE x.parent_no = m.parent_no HAVING count(*) > 0) AS electricity_cost
  FROM material m)
