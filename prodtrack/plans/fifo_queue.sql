-- Each product's overdue dates numbered oldest first.
SELECT due_date, code, product, line, plan_batches, plan_qty, actual_batches, actual_qty,
       pending_batches, pending_qty, queue_pos, queue_pos = 1 AS is_next
FROM queue
