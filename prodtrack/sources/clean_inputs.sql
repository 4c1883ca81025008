-- Clean inputs: the clean master, the clean schedule and the current totals.
WITH RECURSIVE
pm AS (
  SELECT row_no,
         CASE WHEN code IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE code END AS code,
         CASE WHEN product IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE product END AS product,
         CASE WHEN line IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE line END AS line
  FROM product_master
),
clean_master AS (
  SELECT row_no, code, product, line FROM pm
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no) = 1
),
sl_named AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM schedule_lines
),
sl AS (
  SELECT path,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) END AS folder,
         left(file_name, 8) AS stem,
         CASE WHEN code IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE code END AS code,
         CASE WHEN doc_no IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE doc_no END AS doc_no,
         coalesce(CASE WHEN regexp_full_match(qty_raw, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(qty_raw AS DECIMAL(18,4)) END, 0)::DECIMAL(18,4) AS qty,
         CASE WHEN regexp_full_match(due_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(left(due_raw, 10) AS DATE) END AS own_date,
         qty_raw, due_raw, remarks
  FROM sl_named
  WHERE length(file_name) = 13 AND suffix(file_name, '.xlsx')
),
path_flags AS (
  SELECT path, bool_or(own_date IS NOT NULL) AS has_own_date FROM sl GROUP BY path
),
clean_schedule AS (
  SELECT sl.path, folder, stem, code, doc_no, qty,
         CASE WHEN has_own_date THEN own_date
              WHEN regexp_full_match(stem, '[0-9]{8}')
              THEN TRY_CAST(left(stem, 4) || '-' || substr(stem, 5, 2) || '-' || substr(stem, 7, 2) AS DATE)
         END AS due_date,
         remarks, qty_raw, has_own_date
  FROM sl JOIN path_flags USING (path)
),
keyed_rows AS (
  SELECT * FROM actual_rows WHERE record_key IS NOT NULL AND record_key <> ''
),
last_rows AS (
  SELECT * FROM keyed_rows
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY row_no DESC) = 1
),
dated_rows AS (
  SELECT *,
         CASE WHEN regexp_matches(record_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\|\|') AND length(record_key) > 12
              THEN TRY_CAST(left(record_key, 10) AS DATE) END AS key_date
  FROM last_rows
),
totals AS (
  SELECT record_key,
         key_date AS due_date,
         CASE WHEN key_date IS NOT NULL THEN substr(record_key, 13) END AS code,
         coalesce(actual_batches, 0)::BIGINT AS actual_batches,
         coalesce(actual_qty, 0)::DECIMAL(18,4) AS actual_qty,
         updated_at
  FROM dated_rows
)
