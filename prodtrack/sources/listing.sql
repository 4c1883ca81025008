-- Daily-named workbooks of the folder listing, with readability.
, listed AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/', 1) END AS folder
  FROM schedule_files
)
, daily_files AS (
  SELECT path, folder, left(file_name, 8) AS stem, size_bytes, modified_at,
         coalesce(starts_with(hex(head), '504B0304'), false) AS readable
  FROM listed WHERE length(file_name) = 13 AND suffix(file_name, '.xlsx')
)
