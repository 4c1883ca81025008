-- Per production line for one day, lines without plan included.
, ls_day AS (SELECT $day AS d)
, ls_plan AS (
  SELECT code, count(doc_no) AS plan_batches, sum(qty) AS plan_qty
  FROM clean_schedule WHERE due_date = (SELECT d FROM ls_day) GROUP BY code
)
, ls_totals AS (
  SELECT code, actual_batches, actual_qty FROM totals
  WHERE due_date = (SELECT d FROM ls_day) AND code IS NOT NULL
)
, ls_products AS (
  SELECT m.code, m.line,
         coalesce(p.plan_batches, 0) AS plan_batches,
         round_even(coalesce(p.plan_qty, 0), 2) AS plan_qty,
         coalesce(t.actual_batches, 0) AS actual_batches,
         coalesce(t.actual_qty, 0) AS actual_qty
  FROM clean_master m
  LEFT JOIN ls_plan p ON p.code = m.code
  LEFT JOIN ls_totals t ON t.code = m.code
  WHERE m.line IS NOT NULL
)
, ls AS (
  SELECT line, count(*)::BIGINT AS products,
         count(*) FILTER (WHERE plan_batches > 0)::BIGINT AS scheduled_products,
         sum(plan_batches)::BIGINT AS plan_batches, sum(actual_batches)::BIGINT AS actual_batches,
         sum(plan_qty) AS plan_qty, sum(actual_qty) AS actual_qty
  FROM ls_products GROUP BY line
)
SELECT line, products, scheduled_products, plan_batches, actual_batches,
       greatest(plan_batches - actual_batches, 0)::BIGINT AS pending_batches,
       CASE WHEN plan_batches <> 0
            THEN round_even(actual_batches::DOUBLE / plan_batches::DOUBLE * 100, 1) ELSE 0.0 END AS pct,
       plan_qty::DOUBLE AS plan_qty, actual_qty::DOUBLE AS actual_qty,
       round_even(actual_qty - plan_qty, 2)::DOUBLE AS qty_variance,
       CASE WHEN round_even(actual_qty - plan_qty, 2) > 0 THEN 'over'
            WHEN round_even(actual_qty - plan_qty, 2) < 0 THEN 'under' ELSE 'even' END AS variance_class
FROM ls
