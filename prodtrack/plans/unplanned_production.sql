-- Totals without any planned batch behind them.
, planned AS (
  SELECT DISTINCT s.due_date, s.code FROM clean_schedule s JOIN clean_master m ON m.code = s.code
  WHERE s.doc_no IS NOT NULL AND s.due_date IS NOT NULL
)
SELECT t.record_key, t.due_date, t.code, t.actual_batches, t.actual_qty::DOUBLE AS actual_qty,
       EXISTS (SELECT 1 FROM clean_master m WHERE m.code = t.code) AS in_master
FROM totals t
WHERE t.due_date IS NOT NULL AND t.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM planned p WHERE p.due_date = t.due_date AND p.code = t.code)
