-- Display labels of every scheduled due date.
SELECT DISTINCT due_date, strftime(due_date, '%Y-%m-%d') AS iso, strftime(due_date, '%d/%m/%Y') AS dmy,
       strftime(due_date, '%d/%m/%Y') || ' ('
         || ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(due_date)] || ')'
         AS dmy_weekday
FROM clean_schedule WHERE due_date IS NOT NULL
