-- Master rows discarded because an earlier row has the same code.
SELECT row_no, code, product, line, min(row_no) OVER (PARTITION BY code) AS kept_row_no
FROM pm QUALIFY row_no <> min(row_no) OVER (PARTITION BY code)
