-- One row per seq with the number of copies delivered.
SELECT seq, declared_at, due_date, code, batches, qty, count(*)::BIGINT AS copies
FROM declarations GROUP BY ALL
