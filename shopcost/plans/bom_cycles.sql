-- DuckDB check of BOM loops: items that reach themselves, with the fewest edges in a loop.
WITH RECURSIVE edges AS (
  SELECT DISTINCT parent_no AS src, part_no AS dst FROM routing_bom
  WHERE parent_no IS NOT NULL AND part_no IS NOT NULL AND parent_no <> part_no),
reach(start, node, dist, path) AS (
  SELECT src, dst, 1, [dst] FROM edges
  UNION ALL
  SELECT r.start, e.dst, r.dist + 1, list_append(r.path, e.dst)
  FROM reach r JOIN edges e ON r.node = e.src
  WHERE r.node <> r.start AND NOT list_contains(r.path, e.dst))
SELECT start AS item_no, CAST(min(dist) AS INT) AS cycle_len
FROM reach WHERE start = node GROUP BY start
