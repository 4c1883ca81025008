-- The clean schedule.
SELECT path, folder, stem, code, doc_no, qty, due_date, remarks FROM clean_schedule
