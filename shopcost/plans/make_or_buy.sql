-- Own and outside cost where both are known.
SELECT parent_no, process, own_cost, outside_cost, own_cost - outside_cost AS saving
FROM (SELECT 'laser' AS process, parent_no, coalesce(sum(extended_cost), 0) AS own_cost FROM laser_ext GROUP BY parent_no
      UNION ALL SELECT 'bending', parent_no, coalesce(sum(extended_cost), 0) FROM bending_ext GROUP BY parent_no
      UNION ALL SELECT 'welding', parent_no, unit_cost FROM welding_unit
      UNION ALL SELECT 'paint', parent_no, paint_cost FROM (SELECT coalesce(p.parent_no, a.parent_no) AS parent_no, p.paint_cost, a.assembly_cost
FROM (SELECT * FROM product_costs WHERE kind = 'paint' AND parent_no IS NOT NULL QUALIFY row_number() OVER (PARTITION BY parent_no ORDER BY row_no) = 1) p
FULL JOIN (SELECT * FROM product_costs WHERE kind = 'assembly' AND parent_no IS NOT NULL QUALIFY row_number() OVER (PARTITION BY parent_no ORDER BY row_no) = 1) a ON p.parent_no = a.parent_no))
JOIN (SELECT parent_no, unnest(['laser', 'bending', 'welding', 'paint']) AS process,
             unnest([laser_out, bending_out, welding_out, paint_out]) AS outside_cost
      FROM (SELECT * FROM product_costs WHERE kind = 'outsourcing' AND parent_no IS NOT NULL AND row_no > 1 QUALIFY row_number() OVER (PARTITION BY parent_no ORDER BY row_no) = 1)) USING (parent_no, process)
WHERE own_cost IS NOT NULL AND outside_cost IS NOT NULL
