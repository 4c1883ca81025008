-- Overdue work per product.
SELECT code, product, sum(pending_batches)::BIGINT AS pending_batches, sum(pending_qty_dec)::DOUBLE AS pending_qty,
       count(*)::BIGINT AS overdue_dates
FROM backlog_rows WHERE $line_filter GROUP BY code, product
