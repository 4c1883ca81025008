, planned AS (
  SELECT s.due_date, s.code, s.folder, m.line, date_trunc('month', s.due_date)::DATE AS month,
         count(*) OVER (PARTITION BY s.due_date, s.code) AS plan
  FROM clean_schedule s JOIN clean_master m USING (code)
  WHERE s.due_date IS NOT NULL AND s.doc_no IS NOT NULL AND m.product IS NOT NULL AND m.line IS NOT NULL
)
SELECT CASE grouping(p.folder, p.line, p.month) WHEN 0 THEN 'month' WHEN 1 THEN 'line' WHEN 3 THEN 'plant' ELSE 'total' END AS level,
       p.folder, p.line, p.month, count(DISTINCT p.code) AS products, count(*) AS plan_batches,
       count(*) FILTER (coalesce(t.actual_batches, 0) >= p.plan) AS finished_batches,
       round_even(count(*) FILTER (coalesce(t.actual_batches, 0) >= p.plan)::DOUBLE / count(*) * 100, 1) AS pct
FROM planned p LEFT JOIN totals t ON t.due_date = p.due_date AND t.code = p.code
GROUP BY ROLLUP (p.folder, p.line, p.month)
HAVING count(*) > 0
