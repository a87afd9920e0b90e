-- DuckDB check of the multi-level BOM: quantities from each top product over simple paths.
WITH RECURSIVE edges AS (
  SELECT parent_no AS src, part_no AS dst,
         CAST(CASE WHEN max(required_qty) >= 1 THEN max(required_qty) ELSE 1 END AS BIGINT) AS qty
  FROM routing_bom
  WHERE parent_no IS NOT NULL AND part_no IS NOT NULL AND parent_no <> part_no
  GROUP BY parent_no, part_no),
tops AS (SELECT DISTINCT src FROM edges WHERE src NOT IN (SELECT dst FROM edges)),
walk(top_no, item_no, depth, path_qty, path) AS (
  SELECT e.src, e.dst, 1, e.qty, [e.src, e.dst] FROM edges e JOIN tops t ON e.src = t.src
  UNION ALL
  SELECT w.top_no, e.dst, w.depth + 1, w.path_qty * e.qty, list_append(w.path, e.dst)
  FROM walk w JOIN edges e ON w.item_no = e.src
  WHERE NOT list_contains(w.path, e.dst))
SELECT top_no, item_no, CAST(min(depth) AS INT) AS depth, CAST(sum(path_qty) AS BIGINT) AS total_qty
FROM walk GROUP BY top_no, item_no
