-- Rows whose due date differs from the workbook-name date.
, named AS (
  SELECT path, stem, due_date,
         CASE WHEN regexp_full_match(stem, '[0-9]{8}')
              THEN TRY_CAST(left(stem, 4) || '-' || substr(stem, 5, 2) || '-' || substr(stem, 7, 2) AS DATE) END
           AS stem_day
  FROM clean_schedule
)
SELECT path, due_date, stem, count(*)::BIGINT AS rows, (due_date - stem_day)::INTEGER AS days_from_stem
FROM named WHERE due_date IS NOT NULL AND stem_day IS NOT NULL AND due_date <> stem_day
GROUP BY path, due_date, stem, stem_day
