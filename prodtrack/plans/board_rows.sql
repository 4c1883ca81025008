-- Board rows of one day before the status filter.
, board_day AS (SELECT $day AS d)
, board_plan AS (
  SELECT code, count(doc_no) AS plan_batches, sum(qty) AS plan_qty
  FROM clean_schedule WHERE due_date = (SELECT d FROM board_day) GROUP BY code
)
, board_totals AS (
  SELECT code, actual_batches, actual_qty FROM $totals
  WHERE due_date = (SELECT d FROM board_day) AND code IS NOT NULL
)
, board_measured AS (
  SELECT m.row_no, m.code, m.product, m.line,
         coalesce(p.plan_batches, 0)::BIGINT AS plan_batches,
         round_even(coalesce(p.plan_qty, 0), 2) AS plan_qty_dec,
         coalesce(t.actual_batches, 0)::BIGINT AS actual_batches,
         coalesce(t.actual_qty, 0) AS actual_qty_dec
  FROM (SELECT * FROM clean_master WHERE $line_filter AND $search_filter) m
  LEFT JOIN board_plan p ON p.code = m.code
  LEFT JOIN board_totals t ON t.code = m.code
)
, board_rows AS (
  SELECT row_no, code, product, line, plan_batches,
         plan_qty_dec::DOUBLE AS plan_qty,
         actual_batches,
         actual_qty_dec::DOUBLE AS actual_qty,
         greatest(plan_batches - actual_batches, 0)::BIGINT AS pending_batches,
         round_even(greatest(plan_qty_dec - actual_qty_dec, 0), 2)::DOUBLE AS pending_qty,
         CASE WHEN plan_batches <> 0
              THEN round_even(actual_batches::DOUBLE / plan_batches::DOUBLE * 100, 1) ELSE 0.0 END AS pct,
         CASE WHEN plan_batches = 0 THEN 'Sin programación'
              WHEN actual_batches = 0 THEN 'Pendiente'
              WHEN plan_batches - actual_batches <= 0 THEN 'Completado'
              ELSE 'En proceso' END AS status,
         plan_qty_dec, actual_qty_dec
  FROM board_measured
)
