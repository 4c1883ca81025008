-- Overdue headline of one line.
SELECT count(DISTINCT code)::BIGINT AS products, count(DISTINCT due_date)::BIGINT AS dates,
       coalesce(sum(pending_batches), 0)::BIGINT AS pending_batches
FROM backlog_rows WHERE $line_filter
