-- Accepted declarations per whole days late.
SELECT (declared_at::DATE - due_date)::INTEGER AS days_late, count(*)::BIGINT AS declarations,
       sum(coalesce(batches, 0))::BIGINT AS batches
FROM applied WHERE outcome = 'accepted' GROUP BY ALL
