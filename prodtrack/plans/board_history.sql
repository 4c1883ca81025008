-- Every master product on every scheduled day, with plan and totals.
, h_days AS (SELECT DISTINCT due_date FROM clean_schedule WHERE due_date IS NOT NULL)
, h_plan AS (
  SELECT due_date, code, count(doc_no) AS pb, sum(qty) AS pq
  FROM clean_schedule WHERE due_date IS NOT NULL GROUP BY due_date, code
)
, h_totals AS (
  SELECT due_date, code, actual_batches, actual_qty FROM totals WHERE due_date IS NOT NULL AND code IS NOT NULL
)
, h_measured AS (
  SELECT d.due_date, m.code, m.line,
         coalesce(p.pb, 0)::BIGINT AS plan_batches,
         round_even(coalesce(p.pq, 0), 2) AS plan_qty_dec,
         coalesce(t.actual_batches, 0)::BIGINT AS actual_batches,
         coalesce(t.actual_qty, 0) AS actual_qty_dec
  FROM clean_master m CROSS JOIN h_days d
  LEFT JOIN h_plan p ON p.due_date = d.due_date AND p.code = m.code
  LEFT JOIN h_totals t ON t.due_date = d.due_date AND t.code = m.code
)
, history AS (
  SELECT due_date, code, line, plan_batches, plan_qty_dec, actual_batches, actual_qty_dec,
         plan_qty_dec::DOUBLE AS plan_qty, actual_qty_dec::DOUBLE AS actual_qty,
         greatest(plan_batches - actual_batches, 0)::BIGINT AS pending_batches,
         round_even(greatest(plan_qty_dec - actual_qty_dec, 0), 2)::DOUBLE AS pending_qty,
         CASE WHEN plan_batches <> 0
              THEN round_even(actual_batches::DOUBLE / plan_batches::DOUBLE * 100, 1) ELSE 0.0 END AS pct,
         CASE WHEN plan_batches = 0 THEN 'Sin programación'
              WHEN actual_batches = 0 THEN 'Pendiente'
              WHEN plan_batches - actual_batches <= 0 THEN 'Completado'
              ELSE 'En proceso' END AS status
  FROM h_measured
)
