-- Sheet rows that lose to a later row of the same key.
SELECT k.row_no, k.record_key, k.actual_batches, k.actual_qty,
       l.row_no AS kept_row_no, l.actual_batches AS kept_batches, l.actual_qty AS kept_qty
FROM keyed_rows k JOIN last_rows l ON l.record_key = k.record_key
WHERE k.row_no <> l.row_no
