-- Plan of one due day per master code.
SELECT s.code, count(s.doc_no)::BIGINT AS plan_batches, sum(s.qty)::DECIMAL(28,4) AS plan_qty
FROM clean_schedule s
WHERE s.due_date = $day AND s.code IN (SELECT code FROM clean_master WHERE code IS NOT NULL)
GROUP BY s.code
