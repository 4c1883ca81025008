-- Published totals in the layout of the actuals sheet.
SELECT t.record_key AS key, t.actual_batches AS batch_real, t.actual_qty AS cant_real,
       CASE WHEN t.updated_at IS NULL THEN NULL
            WHEN microsecond(t.updated_at) % 1000000 = 0 THEN strftime(t.updated_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(t.updated_at, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp,
       t.code AS codigo, m.product AS producto, strftime(t.due_date, '%Y-%m-%d') AS fecha
FROM merged t LEFT JOIN clean_master m ON m.code = t.code
