-- The clean master.
SELECT row_no, code, product, line FROM clean_master
