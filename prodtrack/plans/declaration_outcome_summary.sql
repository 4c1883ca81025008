-- Declarations, batches and quantity per due date and outcome.
SELECT due_date, outcome, count(*)::BIGINT AS declarations,
       sum(coalesce(batches, 0))::BIGINT AS batches, sum(coalesce(qty, 0))::DECIMAL(28,4) AS qty
FROM applied GROUP BY due_date, outcome
