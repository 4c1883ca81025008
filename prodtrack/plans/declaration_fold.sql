-- Declarations applied in seq order per product-date, as a recursive fold.
, fold(due_date, code, rn, seq, a, q, outcome) AS (
  SELECT DISTINCT due_date, code, 0::BIGINT, NULL::BIGINT, sb, sq, NULL::VARCHAR FROM dj
  UNION ALL
  SELECT x.due_date, x.code, x.rn, x.seq,
         CASE WHEN x.pb > 0 AND greatest(x.pb - f.a, 0) > 0 AND x.b >= 1 AND x.b <= greatest(x.pb - f.a, 0)
                   AND x.dq >= 0
                   AND x.dq <= CASE WHEN greatest(x.pq - f.q, 0) > 0 THEN greatest(x.pq - f.q, 0) ELSE x.pq END
              THEN f.a + x.b ELSE f.a END,
         CASE WHEN x.pb > 0 AND greatest(x.pb - f.a, 0) > 0 AND x.b >= 1 AND x.b <= greatest(x.pb - f.a, 0)
                   AND x.dq >= 0
                   AND x.dq <= CASE WHEN greatest(x.pq - f.q, 0) > 0 THEN greatest(x.pq - f.q, 0) ELSE x.pq END
              THEN (f.q + x.dq)::DECIMAL(18,4) ELSE f.q END,
         CASE WHEN x.pb = 0 THEN 'unscheduled'
              WHEN greatest(x.pb - f.a, 0) = 0 THEN 'already_complete'
              WHEN x.b < 1 THEN 'no_batches'
              WHEN x.b > greatest(x.pb - f.a, 0) THEN 'too_many_batches'
              WHEN x.dq < 0 OR x.dq > CASE WHEN greatest(x.pq - f.q, 0) > 0 THEN greatest(x.pq - f.q, 0) ELSE x.pq END
                THEN 'qty_out_of_range'
              ELSE 'accepted' END
  FROM fold f JOIN dj x ON x.due_date = f.due_date AND x.code = f.code AND x.rn = f.rn + 1
)
, applied AS (
  SELECT dj.seq, dj.declared_at, dj.due_date, dj.code, dj.batches, dj.qty, f.outcome,
         f.a AS batches_after, f.q AS qty_after
  FROM fold f JOIN dj ON dj.seq = f.seq
)
, updates AS (
  SELECT strftime(due_date, '%Y-%m-%d') || '||' || code AS record_key, due_date, code,
         batches_after AS actual_batches, qty_after AS actual_qty, declared_at AS updated_at
  FROM applied WHERE outcome = 'accepted'
  QUALIFY row_number() OVER (PARTITION BY due_date, code ORDER BY seq DESC) = 1
)
, merged AS (
  SELECT record_key, due_date, code, actual_batches, actual_qty, updated_at FROM totals
  WHERE record_key NOT IN (SELECT record_key FROM updates)
  UNION ALL
  SELECT record_key, due_date, code, actual_batches, actual_qty, updated_at FROM updates
)
