-- DuckDB check of the 'weekly_electricity_reconciliation' result; runs after the row definitions of costing_rows.sql.
SELECT w.week_no, b.bill, coalesce(a.allocated, 0) AS allocated, coalesce(a.allocated, 0) - b.bill AS excess
FROM (SELECT DISTINCT week_no FROM ledger) w
LEFT JOIN bills b ON b.week_no = w.week_no AND b.plant = 1
LEFT JOIN (SELECT week_no, sum(allocated_cost) AS allocated FROM power_alloc GROUP BY week_no) a
  ON a.week_no = w.week_no
