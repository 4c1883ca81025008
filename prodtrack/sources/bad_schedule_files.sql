-- Daily-named workbooks that cannot be opened.
SELECT path, folder, stem, size_bytes, modified_at FROM daily_files WHERE NOT readable
