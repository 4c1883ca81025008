-- Document numbers used by more than one schedule row.
SELECT doc_no, count(*)::BIGINT AS rows, count(DISTINCT path)::BIGINT AS paths,
       count(DISTINCT code)::BIGINT AS codes, count(DISTINCT due_date)::BIGINT AS due_dates
FROM clean_schedule WHERE doc_no IS NOT NULL GROUP BY doc_no HAVING count(*) > 1
