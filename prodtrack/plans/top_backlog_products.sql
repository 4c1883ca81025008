-- The k products with the most pending overdue batches.
, bp AS (
  SELECT code, product, sum(pending_batches)::BIGINT AS pending_batches, sum(pending_qty_dec)::DOUBLE AS pending_qty,
         count(*)::BIGINT AS overdue_dates
  FROM backlog_rows GROUP BY code, product
)
, ranked AS (
  SELECT row_number() OVER (ORDER BY pending_batches DESC, pending_qty DESC, code ASC)::INTEGER AS rank, *
  FROM bp
)
SELECT rank, code, product, pending_batches, pending_qty, overdue_dates FROM ranked WHERE rank <= $k
