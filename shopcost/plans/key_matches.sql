-- Items without an equal master record, matched without spaces, hyphens, case and character width.
WITH items AS (
  SELECT 'laser' AS source, program_id AS item FROM laser_jobs UNION ALL SELECT 'bending', part_no FROM bending_jobs
  UNION ALL SELECT 'welding', parent_no FROM welding_jobs UNION ALL SELECT 'routing', parent_no FROM routing_bom),
masters AS (
  SELECT 'laser' AS source, program_id AS match FROM nest_lines UNION SELECT 'bending', part_no FROM routing_bom
  UNION SELECT 'welding', parent_no FROM material_bom UNION SELECT 'routing', parent_no FROM material_bom),
texts AS (SELECT item AS text FROM items UNION SELECT match FROM masters),
keys AS (
  SELECT text, lower(translate(regexp_replace(text, '[ 　－-]', '', 'g'),
    '！＂＃＄％＆＇（）＊＋，．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～',
    '!"#$%&''()*+,./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~')) AS key
  FROM texts WHERE text IS NOT NULL)
SELECT i.source, i.item, m.match, i.uses
FROM (SELECT source, item, count(*) AS uses FROM items GROUP BY source, item) i
JOIN keys a ON i.item = a.text AND a.key <> ''
JOIN keys b ON a.key = b.key
JOIN masters m ON m.match = b.text AND m.source = i.source
WHERE NOT EXISTS (SELECT 1 FROM masters e WHERE e.source = i.source AND e.match = i.item)
