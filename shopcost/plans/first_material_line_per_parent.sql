-- DuckDB check of the 'first_material_line_per_parent' result; runs after the row definitions of costing_rows.sql.
SELECT parent_no, item_no, component_name, parent_category
FROM (SELECT *, row_number() OVER (PARTITION BY parent_no
                                   ORDER BY item_no NULLS LAST, component_name NULLS FIRST,
                                            parent_category NULLS FIRST) AS rn
      FROM material_bom WHERE parent_no IS NOT NULL)
WHERE rn = 1
