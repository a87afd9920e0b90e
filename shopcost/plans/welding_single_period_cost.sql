-- DuckDB check of the 'welding_single_period_cost' result; runs after the row definitions of costing_rows.sql.
SELECT p.parent_no, CAST(sum(p.done_qty) AS BIGINT) AS qty,
       coalesce(sum(w.welding_wage * p.s / nullif(t.total_s, 0)), 0) AS allocated_cost,
       coalesce(sum(w.welding_wage * p.s / nullif(t.total_s, 0)), 0) / nullif(sum(p.done_qty), 0) AS unit_cost
FROM welding_pairs p
CROSS JOIN (SELECT sum(s) AS total_s FROM welding_pairs) t
CROSS JOIN (SELECT week_no FROM welding_pairs ORDER BY start_ts DESC, log_id DESC LIMIT 1) lw
LEFT JOIN pools w ON w.week_no = lw.week_no
WHERE p.parent_no IS NOT NULL GROUP BY p.parent_no
