-- Per workbook: rows, rows without a due date, fallback used.
SELECT path, count(*)::BIGINT AS rows, count(*) FILTER (WHERE due_date IS NULL)::BIGINT AS null_dates,
       NOT bool_or(has_own_date) AS fallback_used
FROM clean_schedule GROUP BY path
