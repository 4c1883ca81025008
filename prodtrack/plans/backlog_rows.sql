-- Scheduled product-dates with batches pending, and those due before the as-of date.
, bl_pending AS (
  SELECT due_date, code, product, line, plan_batches, plan_qty, total_batches AS actual_batches, actual_qty,
         greatest(plan_batches - total_batches, 0)::BIGINT AS pending_batches,
         round_even(greatest(plan_qty_dec - actual_qty_dec, 0), 2) AS pending_qty_dec
  FROM progress_rows WHERE plan_batches - total_batches > 0
)
, backlog_rows AS (
  SELECT *, pending_qty_dec::DOUBLE AS pending_qty FROM bl_pending WHERE due_date < $as_of
)
, queue AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY due_date)::INTEGER AS queue_pos FROM backlog_rows
)
