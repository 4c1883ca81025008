-- Drill-down report lines of the overdue queue.
SELECT code, due_date, queue_pos, pending_batches, pending_qty,
       CASE WHEN product IS NULL THEN code
            ELSE code || '  —  ' || left(product, 55) || CASE WHEN length(product) > 55 THEN '...' ELSE '' END
       END AS product_label,
       strftime(due_date, '%d/%m/%Y') || ' ('
         || ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(due_date)] || ')'
         AS date_label,
       CASE WHEN queue_pos = 1 THEN 'DECLARAR PRIMERO' ELSE '#' || queue_pos || ' en cola' END AS queue_label
FROM queue WHERE $line_filter
