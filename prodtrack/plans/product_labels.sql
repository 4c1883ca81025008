-- Board and backlog labels of every master product.
SELECT code,
       CASE WHEN product IS NULL THEN code
            ELSE code || '  —  ' || left(product, 60) || CASE WHEN length(product) > 60 THEN '...' ELSE '' END
       END AS board_label,
       CASE WHEN product IS NULL THEN code
            ELSE code || '  —  ' || left(product, 55) || CASE WHEN length(product) > 55 THEN '...' ELSE '' END
       END AS backlog_label
FROM clean_master WHERE code IS NOT NULL
