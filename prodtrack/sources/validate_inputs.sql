-- Table of input checks.
, raw_lines AS (
  SELECT CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) END AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM schedule_lines
)
, folders AS (SELECT folder FROM listed UNION SELECT folder FROM raw_lines)
, checks AS (
  SELECT 'master_rows' AS "check", NULL::VARCHAR AS folder, (SELECT count(*) FROM product_master) AS n
  UNION ALL
  SELECT 'workbooks', f.folder,
         (SELECT count(*) FROM daily_files d WHERE d.folder IS NOT DISTINCT FROM f.folder)
  FROM folders f
  UNION ALL
  SELECT 'schedule_rows', f.folder,
         (SELECT count(*) FROM raw_lines r WHERE r.folder IS NOT DISTINCT FROM f.folder
            AND length(r.file_name) = 13 AND suffix(r.file_name, '.xlsx'))
  FROM folders f
)
SELECT "check", folder, n::BIGINT AS n, n > 0 AS ok FROM checks
