-- The backlog headline seen from every day of the period, computed day by day.
, days AS (
  SELECT unnest(generate_series($start::TIMESTAMP, $end::TIMESTAMP, INTERVAL 1 DAY))::DATE AS as_of
)
SELECT as_of, count(DISTINCT code)::BIGINT AS products, count(DISTINCT due_date)::BIGINT AS dates,
       coalesce(sum(pending_batches), 0)::BIGINT AS pending_batches,
       coalesce(sum(pending_qty_dec), 0)::DOUBLE AS pending_qty
FROM days LEFT JOIN bl_pending ON bl_pending.due_date < days.as_of
GROUP BY as_of
