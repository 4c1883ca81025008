-- Headline figures over the board rows of one day.
, k AS (
  SELECT count(*)::BIGINT AS products,
         count(*) FILTER (WHERE plan_batches > 0)::BIGINT AS scheduled_products,
         coalesce(sum(plan_batches), 0)::BIGINT AS plan_batches,
         coalesce(sum(plan_qty_dec), 0) AS plan_qty_dec,
         coalesce(sum(actual_batches), 0)::BIGINT AS actual_batches,
         coalesce(sum(actual_qty_dec), 0) AS actual_qty_dec
  FROM board_rows
)
SELECT products, scheduled_products, plan_batches, plan_qty_dec::DOUBLE AS plan_qty,
       actual_batches, actual_qty_dec::DOUBLE AS actual_qty,
       CASE WHEN plan_batches > 0 THEN actual_batches::DOUBLE / plan_batches::DOUBLE * 100 ELSE 0.0 END AS pct,
       (plan_batches - actual_batches)::BIGINT AS net_pending_batches,
       greatest(plan_qty_dec - actual_qty_dec, 0)::DOUBLE AS pending_qty
FROM k
