-- Distinct due dates and workbooks that gave rows.
SELECT count(DISTINCT due_date)::BIGINT AS due_dates, count(DISTINCT path)::BIGINT AS source_files
FROM clean_schedule
