-- Daily completion series with a progress band.
, d AS (
  SELECT due_date, sum(plan_batches)::BIGINT AS plan_batches, sum(actual_batches)::BIGINT AS actual_batches,
         sum(plan_qty_dec)::DOUBLE AS plan_qty, sum(actual_qty_dec)::DOUBLE AS actual_qty
  FROM pr_selected GROUP BY due_date
)
, p AS (
  SELECT *, CASE WHEN plan_batches = 0
                 THEN (CASE WHEN actual_batches = 0 THEN NULL WHEN actual_batches > 0 THEN 100.0 ELSE 0.0 END)
                 ELSE round_even(least(greatest(actual_batches::DOUBLE / plan_batches::DOUBLE * 100, 0.0), 100.0), 1)
            END AS pct
  FROM d
)
SELECT due_date, plan_batches, actual_batches, plan_qty, actual_qty,
       greatest(plan_batches - actual_batches, 0)::BIGINT AS pending_batches, pct,
       CASE WHEN pct >= 100 THEN 'Completado' WHEN pct >= 75 THEN 'Avanzando'
            WHEN pct >= 50 THEN 'En proceso' ELSE 'Crítico' END AS band
FROM p
