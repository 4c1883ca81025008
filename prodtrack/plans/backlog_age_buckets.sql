-- Overdue work per line and age bucket.
SELECT line,
       CASE WHEN ($as_of - due_date) >= 31 THEN '31+' WHEN ($as_of - due_date) >= 8 THEN '8-30' ELSE '1-7' END
         AS age_bucket,
       count(*)::BIGINT AS items, sum(pending_batches)::BIGINT AS pending_batches,
       round_even(sum(pending_qty_dec), 2)::DOUBLE AS pending_qty
FROM backlog_rows GROUP BY ALL
