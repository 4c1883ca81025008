-- Completion headline over the selected product-dates.
, k AS (
  SELECT coalesce(sum(plan_batches), 0)::BIGINT AS plan_batches,
         coalesce(sum(actual_batches), 0)::BIGINT AS actual_batches,
         count(*) FILTER (WHERE pct >= 100)::BIGINT AS completed_items,
         count(*)::BIGINT AS total_items
  FROM pr_selected
)
SELECT plan_batches, actual_batches, greatest(plan_batches - actual_batches, 0)::BIGINT AS pending_batches,
       CASE WHEN plan_batches <> 0
            THEN round_even(actual_batches::DOUBLE / plan_batches::DOUBLE * 100, 1) ELSE 0.0 END AS pct,
       completed_items, total_items
FROM k
