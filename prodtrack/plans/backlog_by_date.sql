-- Overdue work per due date.
SELECT due_date, count(*)::BIGINT AS products, sum(pending_batches)::BIGINT AS pending_batches,
       round_even(sum(pending_qty_dec), 2)::DOUBLE AS pending_qty
FROM backlog_rows GROUP BY due_date
