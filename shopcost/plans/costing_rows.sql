-- Row-level costing definitions in DuckDB SQL, one common table expression per step.
-- Every query check below starts with these and computes its result row by row, without
-- the aggregate-first rewriting the Spark plans use, so the two sides check each other.
-- Range: the 2025 reporting year. Weeks start on Sunday: strftime('%U') + 1.
laser_kept AS (
  SELECT *, CAST(strftime(start_ts, '%U') AS INT) + 1 AS week_no,
         (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS d
  FROM laser_jobs
  WHERE start_ts >= TIMESTAMP '2025-01-01 00:00:00' AND end_ts <= TIMESTAMP '2025-12-31 23:59:59'),
bending_kept AS (
  SELECT *, CAST(strftime(start_ts, '%U') AS INT) + 1 AS week_no,
         (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS d
  FROM bending_jobs
  WHERE start_ts >= TIMESTAMP '2025-01-01 00:00:00' AND end_ts <= TIMESTAMP '2025-12-31 23:59:59'),
welding_kept AS (
  SELECT *, CAST(strftime(start_ts, '%U') AS INT) + 1 AS week_no,
         (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS d
  FROM welding_jobs
  WHERE end_ts BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'),
pools AS (
  SELECT week_no, coalesce(sum(nesting_wage), 0) AS nesting_wage,
         coalesce(sum(laser_wage), 0) AS laser_wage, coalesce(sum(bending_wage), 0) AS bending_wage,
         coalesce(sum(welding_wage), 0) AS welding_wage
  FROM wage_weeks WHERE week_no IS NOT NULL GROUP BY week_no),
laser_week AS (SELECT week_no, sum(d) AS w FROM laser_kept GROUP BY week_no),
bending_week AS (SELECT week_no, sum(d) AS w FROM bending_kept GROUP BY week_no),
nest_tot AS (SELECT program_id, coalesce(sum(nest_qty), 0) AS raw_total FROM nest_lines GROUP BY program_id),
mb AS (SELECT part_no, parent_no, required_qty FROM routing_bom WHERE process_code = 'MB'),
mc AS (SELECT part_no, parent_no, required_qty FROM routing_bom WHERE process_code = 'MC'),
laser_pairs AS (
  SELECT k.log_id, k.week_no, k.d, n.part_no AS part0,
         coalesce(r.parent_no, split_part(n.part_no, '-', 1)) AS parent0,
         CASE WHEN n.nest_qty >= 1 THEN n.nest_qty ELSE 1 END AS q,
         CASE WHEN t.raw_total >= 1 THEN t.raw_total ELSE 1 END AS tot
  FROM laser_kept k
  LEFT JOIN nest_lines n ON k.program_id IS NOT DISTINCT FROM n.program_id
  LEFT JOIN mb r ON n.part_no IS NOT DISTINCT FROM r.part_no AND n.program_id IS NOT NULL
  LEFT JOIN nest_tot t ON n.program_id IS NOT DISTINCT FROM t.program_id AND n.program_id IS NOT NULL),
laser_rows AS (
  SELECT p.log_id, p.week_no, p.d, p.q,
         coalesce(p.part0, 'None') AS part_no,
         CASE WHEN p.part0 IS NULL THEN 'None' ELSE p.parent0 END AS parent_no,
         p.d * p.q / p.tot AS allocated_s,
         w.laser_wage * (p.d * p.q / p.tot) / nullif(lw.w, 0) AS cost,
         w.nesting_wage * (p.d * p.q / p.tot) / nullif(lw.w, 0) AS nesting_cost
  FROM laser_pairs p JOIN laser_week lw ON p.week_no = lw.week_no
  LEFT JOIN pools w ON p.week_no = w.week_no),
bending_rows AS (
  SELECT k.log_id, k.week_no, k.d, k.part_no,
         CASE WHEN k.part_no IS NULL THEN r.parent_no
              ELSE coalesce(r.parent_no, split_part(k.part_no, '-', 1)) END AS parent_no,
         r.required_qty,
         CASE WHEN k.done_qty = 0 THEN (CASE WHEN r.required_qty >= 1 THEN r.required_qty ELSE 1 END)
              ELSE k.done_qty END AS q,
         w.bending_wage * k.d / nullif(bw.w, 0) AS cost
  FROM bending_kept k
  LEFT JOIN mc r ON k.part_no IS NOT DISTINCT FROM r.part_no
  JOIN bending_week bw ON k.week_no = bw.week_no
  LEFT JOIN pools w ON k.week_no = w.week_no),
std AS (
  SELECT parent_no, std_time,
         CASE WHEN regexp_full_match(trim(std_time), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(std_time) AS BIGINT) IS NOT NULL
              THEN TRY_CAST(trim(std_time) AS BIGINT) ELSE 0 END AS m,
         coalesce(regexp_full_match(trim(std_time), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(std_time) AS BIGINT) IS NOT NULL, false) AS valid
  FROM std_times),
welding_pairs AS (
  SELECT k.log_id, k.week_no, k.parent_no, k.done_qty, k.start_ts, coalesce(s.m, 0) * k.done_qty AS s
  FROM welding_kept k LEFT JOIN std s ON k.parent_no IS NOT DISTINCT FROM s.parent_no
  WHERE k.done_qty >= 1),
welding_week AS (SELECT week_no, sum(s) AS w FROM welding_pairs GROUP BY week_no),
welding_rows AS (
  SELECT p.*, w.welding_wage * p.s / nullif(ww.w, 0) AS cost
  FROM welding_pairs p JOIN welding_week ww ON p.week_no = ww.week_no
  LEFT JOIN pools w ON p.week_no = w.week_no),
laser_unit AS (
  SELECT part_no, parent_no, CAST(sum(q) AS BIGINT) AS qty, coalesce(sum(cost), 0) AS allocated_cost,
         coalesce(sum(cost), 0) / nullif(sum(q), 0) AS unit_cost
  FROM laser_rows GROUP BY part_no, parent_no),
nesting_unit AS (
  SELECT part_no, parent_no, CAST(sum(q) AS BIGINT) AS qty, coalesce(sum(nesting_cost), 0) AS allocated_cost,
         coalesce(sum(nesting_cost), 0) / nullif(sum(q), 0) AS unit_cost
  FROM laser_rows GROUP BY part_no, parent_no),
bending_unit AS (
  SELECT part_no, parent_no, CAST(sum(q) AS BIGINT) AS qty, coalesce(sum(cost), 0) AS allocated_cost,
         coalesce(sum(cost), 0) / nullif(sum(q), 0) AS unit_cost
  FROM bending_rows WHERE part_no IS NOT NULL AND parent_no IS NOT NULL GROUP BY part_no, parent_no),
welding_unit AS (
  SELECT parent_no, CAST(sum(done_qty) AS BIGINT) AS qty, coalesce(sum(cost), 0) AS allocated_cost,
         coalesce(sum(cost), 0) / nullif(sum(done_qty), 0) AS unit_cost
  FROM welding_rows WHERE parent_no IS NOT NULL GROUP BY parent_no),
laser_ext AS (
  SELECT u.*, r.required_qty,
         CASE WHEN r.required_qty > 0 THEN u.unit_cost * r.required_qty ELSE u.unit_cost END AS extended_cost
  FROM laser_unit u LEFT JOIN mb r
    ON u.part_no IS NOT DISTINCT FROM r.part_no AND u.parent_no IS NOT DISTINCT FROM r.parent_no),
nesting_ext AS (
  SELECT u.*, r.required_qty,
         CASE WHEN r.required_qty > 0 THEN u.unit_cost * r.required_qty ELSE u.unit_cost END AS extended_cost
  FROM nesting_unit u LEFT JOIN mb r
    ON u.part_no IS NOT DISTINCT FROM r.part_no AND u.parent_no IS NOT DISTINCT FROM r.parent_no),
bending_ext AS (
  SELECT u.*, r.required_qty,
         CASE WHEN r.required_qty > 0 THEN u.unit_cost * r.required_qty ELSE u.unit_cost END AS extended_cost
  FROM bending_unit u LEFT JOIN mc r
    ON u.part_no IS NOT DISTINCT FROM r.part_no AND u.parent_no IS NOT DISTINCT FROM r.parent_no),
material_lines AS (
  SELECT *, CASE WHEN product_category IN ('F01', 'F03', 'F05') THEN hardware_price * qty
                 ELSE sheet_price * total_weight END AS line_cost
  FROM (SELECT DISTINCT m.parent_no, m.parent_name, m.parent_category, m.item_no, m.component_name,
               m.revision, m.spec, m.qty, m.weight, m.area, m.product_category, m.nesting, m.laser,
               m.bending, m.welding, m.total_weight, m.total_area, h.hardware_price, s.sheet_price
        FROM material_bom m
        LEFT JOIN hardware_prices h ON m.component_name IS NOT DISTINCT FROM h.component_name
        LEFT JOIN sheet_prices s ON m.product_category IS NOT DISTINCT FROM s.product_category)),
material AS (
  SELECT parent_no, parent_category, coalesce(sum(line_cost), 0) AS material_cost
  FROM material_lines WHERE parent_no IS NOT NULL AND parent_category IS NOT NULL
  GROUP BY parent_no, parent_category),
ledger AS (
  SELECT 'laser' AS process, week_no, part_no, parent_no, q AS qty, allocated_s / 60 AS minutes FROM laser_rows
  UNION ALL SELECT 'bending', week_no, part_no, parent_no, q, d / 60 FROM bending_rows
  UNION ALL SELECT 'welding', week_no, parent_no, parent_no, done_qty, CAST(s AS DOUBLE) FROM welding_pairs),
activity_minutes AS (
  SELECT week_no,
         coalesce(sum(CASE WHEN process = 'laser' THEN minutes END), 0) AS laser_minutes,
         coalesce(sum(CASE WHEN process = 'bending' THEN minutes END), 0) AS bending_minutes,
         coalesce(sum(CASE WHEN process = 'welding' THEN minutes END), 0) AS welding_minutes
  FROM ledger GROUP BY week_no),
meter_long AS (
  SELECT week_no, 1 AS meter, consuming_1 AS usage FROM meter_usage WHERE row_no <> 0
  UNION ALL SELECT week_no, 2, consuming_2 FROM meter_usage WHERE row_no <> 0
  UNION ALL SELECT week_no, 3, consuming_3 FROM meter_usage WHERE row_no <> 0
  UNION ALL SELECT week_no, 4, consuming_4 FROM meter_usage WHERE row_no <> 0
  UNION ALL SELECT week_no, 5, consuming_5 FROM meter_usage WHERE row_no <> 0
  UNION ALL SELECT week_no, 6, consuming_6 FROM meter_usage WHERE row_no <> 0
  UNION ALL SELECT week_no, 7, consuming_7 FROM meter_usage WHERE row_no <> 0),
meter_weekly AS (
  SELECT week_no, meter, coalesce(sum(usage), 0) AS usage
  FROM meter_long WHERE week_no IS NOT NULL GROUP BY week_no, meter),
tariff AS (
  SELECT CAST(meter AS INT) AS meter, CAST(plant AS INT) AS plant, CAST(mult AS DOUBLE) AS mult,
         CAST(rate AS DOUBLE) AS rate, CAST(cap AS DOUBLE) AS cap, CAST(days AS DOUBLE) AS days
  FROM (VALUES (1, 1, 40, 5.05, NULL, NULL), (2, 1, 40, 5.05, NULL, NULL), (3, 1, 80, 3.33, 99, 29),
               (4, 1, 80, 2.58, 99, 34), (5, 2, 1, 5.05, NULL, NULL), (6, 2, 1, 2.58, 14, 35),
               (7, 2, 80, 2.58, 99, 35)) v(meter, plant, mult, rate, cap, days)),
charges AS (
  SELECT w.week_no, t.meter, t.plant, u.usage,
         (u.usage * t.mult * t.rate
          + coalesce(t.cap * (CASE WHEN w.week_no BETWEEN 23 AND 40 THEN 236.2 ELSE 173.2 END) * 7 / t.days, 0))
         / 1.05 AS charge
  FROM (SELECT DISTINCT week_no FROM ledger) w CROSS JOIN tariff t
  LEFT JOIN meter_weekly u ON u.week_no = w.week_no + 1 AND u.meter = t.meter),
bills AS (SELECT week_no, plant, sum(charge) AS bill FROM charges GROUP BY week_no, plant),
ledger_cost AS (
  SELECT l.*, b.bill * l.minutes
              / nullif(m.laser_minutes + m.bending_minutes + m.welding_minutes, 0) AS cost
  FROM ledger l JOIN activity_minutes m ON l.week_no = m.week_no
  LEFT JOIN bills b ON b.week_no = l.week_no AND b.plant = 1),
power_alloc AS (
  SELECT process, week_no, part_no, parent_no, CAST(sum(qty) AS BIGINT) AS qty, sum(minutes) AS minutes,
         coalesce(sum(cost), 0) AS allocated_cost
  FROM ledger_cost GROUP BY process, week_no, part_no, parent_no),
power_unit AS (
  SELECT process, part_no, parent_no, CAST(sum(qty) AS BIGINT) AS qty,
         coalesce(sum(allocated_cost), 0) AS allocated_cost,
         coalesce(sum(allocated_cost), 0) / nullif(sum(qty), 0) AS unit_cost
  FROM power_alloc WHERE part_no IS NOT NULL AND parent_no IS NOT NULL
  GROUP BY process, part_no, parent_no),
power_ext AS (
  SELECT u.*, r.required_qty,
         CASE WHEN r.required_qty > 0 THEN u.unit_cost * r.required_qty ELSE u.unit_cost END AS extended_cost
  FROM power_unit u JOIN routing_bom r
    ON u.part_no IS NOT DISTINCT FROM r.part_no AND u.parent_no IS NOT DISTINCT FROM r.parent_no
   AND r.process_code = CASE u.process WHEN 'laser' THEN 'MB' ELSE 'MC' END
  WHERE u.process IN ('laser', 'bending')
  UNION ALL
  SELECT u.*, NULL, u.unit_cost FROM power_unit u
  WHERE u.process IN ('laser', 'bending') AND NOT EXISTS (
    SELECT 1 FROM routing_bom r
    WHERE u.part_no IS NOT DISTINCT FROM r.part_no AND u.parent_no IS NOT DISTINCT FROM r.parent_no
      AND r.process_code = CASE u.process WHEN 'laser' THEN 'MB' ELSE 'MC' END))
