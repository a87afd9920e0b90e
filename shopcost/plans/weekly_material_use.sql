-- Every productive welding job with every distinct material line of its product.
SELECT k.week_no, m.product_category, m.component_name, count(DISTINCT k.parent_no) AS products,
       coalesce(sum(k.done_qty * m.qty), 0) AS qty, coalesce(sum(k.done_qty * m.total_weight), 0) AS weight
FROM welding_kept k JOIN (SELECT DISTINCT * FROM material_bom) m ON k.parent_no = m.parent_no
WHERE k.done_qty >= 1 GROUP BY ALL
