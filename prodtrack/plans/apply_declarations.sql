-- Declarations applied in order with running totals.
SELECT seq, due_date, code, batches, qty, outcome, batches_after, qty_after FROM applied
