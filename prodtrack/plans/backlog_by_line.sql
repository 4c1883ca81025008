-- Overdue work per line.
SELECT line, count(DISTINCT code)::BIGINT AS products, count(DISTINCT due_date)::BIGINT AS dates,
       sum(pending_batches)::BIGINT AS pending_batches, round_even(sum(pending_qty_dec), 2)::DOUBLE AS pending_qty
FROM backlog_rows GROUP BY line
