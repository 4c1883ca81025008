-- Totals after merging the final running totals of every touched product-date.
SELECT record_key, due_date, code, actual_batches, actual_qty, updated_at FROM merged
