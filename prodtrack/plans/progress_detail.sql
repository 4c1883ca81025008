-- Plan against production per scheduled product and due date.
SELECT due_date, code, product, line, plan_batches, plan_qty, actual_batches, actual_qty, pct, qty_pct
FROM progress_rows
