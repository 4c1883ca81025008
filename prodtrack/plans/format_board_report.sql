-- The filtered board as display text.
SELECT code, status,
       format('{:,.2f}', round_even(plan_qty, 2)) AS plan_qty_text,
       format('{:,.2f}', round_even(actual_qty, 2)) AS actual_qty_text,
       format('{:,.2f}', round_even(pending_qty, 2)) AS pending_qty_text,
       format('{:.1f}%', pct) AS pct_text
FROM board_rows WHERE $status_filter
