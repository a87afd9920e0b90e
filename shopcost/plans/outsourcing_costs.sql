-- The first row that names each product in the outsourcing list.
SELECT parent_no, laser_out, bending_out, welding_out, paint_out, other_out, blackening_out, punching_out
FROM (SELECT * FROM product_costs WHERE kind = 'outsourcing' AND parent_no IS NOT NULL AND row_no > 1 QUALIFY row_number() OVER (PARTITION BY parent_no ORDER BY row_no) = 1)
