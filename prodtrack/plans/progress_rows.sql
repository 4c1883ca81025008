-- Plan against production per scheduled product-date (named products with a line).
, pr_plan AS (
  SELECT s.due_date, s.code, m.product, m.line, count(s.doc_no) AS plan_batches, sum(s.qty) AS plan_qty
  FROM clean_schedule s JOIN clean_master m ON m.code = s.code
  WHERE s.due_date IS NOT NULL AND m.product IS NOT NULL AND m.line IS NOT NULL
  GROUP BY s.due_date, s.code, m.product, m.line
)
, pr_joined AS (
  SELECT p.*, coalesce(t.actual_batches, 0) AS total_batches, coalesce(t.actual_qty, 0) AS total_qty
  FROM pr_plan p LEFT JOIN $totals t ON t.due_date = p.due_date AND t.code = p.code
)
, progress_rows AS (
  SELECT due_date, code, product, line, plan_batches::BIGINT AS plan_batches,
         plan_qty::DOUBLE AS plan_qty,
         least(total_batches, plan_batches)::BIGINT AS actual_batches,
         total_qty::DOUBLE AS actual_qty,
         CASE WHEN plan_batches <> 0
              THEN round_even(least(total_batches, plan_batches)::DOUBLE / plan_batches::DOUBLE * 100, 1) END AS pct,
         CASE WHEN plan_qty = 0 THEN (CASE WHEN total_qty = 0 THEN NULL WHEN total_qty > 0 THEN 100.0 ELSE 0.0 END)
              ELSE round_even(least(greatest(total_qty::DOUBLE / plan_qty::DOUBLE * 100, 0.0), 100.0), 1) END AS qty_pct,
         plan_qty AS plan_qty_dec, total_qty AS actual_qty_dec, total_batches::BIGINT AS total_batches
  FROM pr_joined
)
, pr_selected AS (
  SELECT * FROM progress_rows
  WHERE due_date >= $start AND due_date <= $end AND $line_filter
)
