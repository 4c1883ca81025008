, compared AS (
  SELECT seq, due_date, code, batches, qty, qty::DOUBLE / batches AS unit_qty, outcome
  FROM applied WHERE batches >= 1 AND qty > 0
)
, usual AS (SELECT code, median(unit_qty) AS usual_qty FROM compared GROUP BY code)
SELECT seq, due_date, code, batches, qty, unit_qty, usual_qty, outcome
FROM compared JOIN usual USING (code)
WHERE unit_qty >= 5 * usual_qty OR unit_qty <= usual_qty / 5
