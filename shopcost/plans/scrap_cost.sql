-- Job by job: the cost of a job times its share of bad pieces.
SELECT process, week_no, item, CAST(sum(bad) AS BIGINT) AS bad_qty, CAST(sum(done) AS BIGINT) AS done_qty,
       coalesce(sum(CASE WHEN bad + done = 0 THEN 0 ELSE cost * bad / (bad + done) END), 0) AS scrap_cost
FROM (SELECT 'laser' AS process, k.week_no, program_id AS item, greatest(coalesce(bad_qty, 0), 0) AS bad,
             greatest(coalesce(done_qty, 0), 0) AS done, laser_wage * d / nullif(w, 0) AS cost
      FROM laser_kept k JOIN laser_week lw ON k.week_no = lw.week_no LEFT JOIN pools p ON k.week_no = p.week_no
      UNION ALL
      SELECT 'bending', k.week_no, part_no, greatest(coalesce(bad_qty, 0), 0),
             greatest(coalesce(done_qty, 0), 0), bending_wage * d / nullif(w, 0)
      FROM bending_kept k JOIN bending_week bw ON k.week_no = bw.week_no LEFT JOIN pools p ON k.week_no = p.week_no)
GROUP BY process, week_no, item HAVING sum(bad) > 0
