-- Master products whose code or name matches the pattern, ignoring case.
SELECT row_no, code, product, line FROM clean_master WHERE $search_filter
