-- Distinct due dates with the first and last marked.
SELECT DISTINCT due_date,
       due_date = (SELECT min(due_date) FROM clean_schedule) AS is_first,
       due_date = (SELECT max(due_date) FROM clean_schedule) AS is_last
FROM clean_schedule WHERE due_date IS NOT NULL
