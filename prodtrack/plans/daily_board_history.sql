-- The unfiltered board of every scheduled day.
SELECT due_date, code, plan_batches, plan_qty, actual_batches, actual_qty, pending_batches, pending_qty, pct, status
FROM history
