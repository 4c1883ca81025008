-- The current totals.
SELECT record_key, due_date, code, actual_batches, actual_qty, updated_at FROM totals
