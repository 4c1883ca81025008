-- Product-dates with more batches reported than planned.
SELECT due_date, code, product, line, plan_batches, total_batches AS actual_batches,
       (total_batches - plan_batches)::BIGINT AS excess_batches, plan_qty, actual_qty_dec::DOUBLE AS actual_qty
FROM progress_rows WHERE plan_batches > 0 AND total_batches > plan_batches
