-- The day's progress bar: unrounded percent, capped bar value and band.
, k AS (
  SELECT coalesce(sum(plan_batches), 0) AS plan_batches, coalesce(sum(actual_batches), 0) AS actual_batches
  FROM board_rows
)
, p AS (
  SELECT plan_batches,
         CASE WHEN plan_batches > 0 THEN actual_batches::DOUBLE / plan_batches::DOUBLE * 100 ELSE 0.0 END AS pct
  FROM k
)
SELECT pct, least(pct, 100.0) AS bar_pct,
       CASE WHEN plan_batches = 0 THEN NULL WHEN pct >= 80 THEN 'high' WHEN pct >= 40 THEN 'medium' ELSE 'low' END AS band
FROM p
