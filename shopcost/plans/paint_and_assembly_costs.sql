-- The first row that names each product in the paint list and in the assembly list.
SELECT coalesce(p.parent_no, a.parent_no) AS parent_no, p.paint_cost, a.assembly_cost
FROM (SELECT * FROM product_costs WHERE kind = 'paint' AND parent_no IS NOT NULL QUALIFY row_number() OVER (PARTITION BY parent_no ORDER BY row_no) = 1) p
FULL JOIN (SELECT * FROM product_costs WHERE kind = 'assembly' AND parent_no IS NOT NULL QUALIFY row_number() OVER (PARTITION BY parent_no ORDER BY row_no) = 1) a ON p.parent_no = a.parent_no
