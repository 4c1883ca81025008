-- Schedule codes missing from the master.
, unknown AS (
  SELECT code, count(*)::BIGINT AS rows, count(doc_no)::BIGINT AS batches, sum(qty)::DECIMAL(28,4) AS qty,
         min(due_date) AS first_due, max(due_date) AS last_due
  FROM clean_schedule s
  WHERE code IS NULL OR code NOT IN (SELECT code FROM clean_master WHERE code IS NOT NULL)
  GROUP BY code
)
SELECT u.*, coalesce(regexp_full_match(u.code, '[0-9]+') AND length(u.code) < 8
                     AND lpad(u.code, 8, '0') IN (SELECT code FROM clean_master WHERE code IS NOT NULL), false)
         AS padded_match
FROM unknown u
