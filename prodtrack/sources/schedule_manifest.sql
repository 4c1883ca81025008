-- Per folder: daily workbooks and the eight latest stems.
SELECT folder, count(*)::BIGINT AS files, list(stem ORDER BY stem DESC)[1:8] AS latest
FROM daily_files GROUP BY folder
