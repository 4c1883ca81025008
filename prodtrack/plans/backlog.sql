-- Overdue product-dates with pending batches.
SELECT due_date, code, product, line, plan_batches, plan_qty, actual_batches, actual_qty,
       pending_batches, pending_qty
FROM backlog_rows
