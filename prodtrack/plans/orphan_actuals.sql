-- Totals that can never match a plan.
SELECT record_key,
       CASE WHEN due_date IS NULL THEN 'bad_key' ELSE 'unknown_code' END AS reason,
       actual_batches, actual_qty
FROM totals
WHERE due_date IS NULL OR code NOT IN (SELECT code FROM clean_master WHERE code IS NOT NULL)
