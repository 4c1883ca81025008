-- The status-filtered board of one day.
SELECT code, product, line, plan_batches, plan_qty, actual_batches, actual_qty,
       pending_batches, pending_qty, pct, status
FROM board_rows WHERE $status_filter
