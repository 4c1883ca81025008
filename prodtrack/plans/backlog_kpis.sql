-- Headline of the overdue work.
SELECT count(DISTINCT code)::BIGINT AS products, count(DISTINCT due_date)::BIGINT AS dates,
       coalesce(sum(pending_batches), 0)::BIGINT AS pending_batches,
       coalesce(sum(pending_qty_dec), 0)::DOUBLE AS pending_qty
FROM backlog_rows
