-- DuckDB check of the 'welding_parents_without_std_time' result; runs after the row definitions of costing_rows.sql.
SELECT k.parent_no, CAST(count(*) AS BIGINT) AS jobs, CAST(sum(k.done_qty) AS BIGINT) AS done_qty,
       EXISTS (SELECT 1 FROM std_times s WHERE s.parent_no = k.parent_no) AS listed
FROM welding_kept k
WHERE k.done_qty >= 1 AND k.parent_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM std s WHERE s.parent_no = k.parent_no AND s.valid AND s.m > 0)
GROUP BY k.parent_no
