-- Plan per product-date over the whole schedule.
SELECT due_date, code, product, line, plan_batches::BIGINT AS plan_batches, plan_qty::DECIMAL(28,4) AS plan_qty
FROM pr_plan
