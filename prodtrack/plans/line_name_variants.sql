-- Line names differing only by case or surrounding white space.
, lv AS (
  SELECT line, count(*)::BIGINT AS products,
         lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS canonical
  FROM clean_master WHERE line IS NOT NULL GROUP BY line
)
SELECT line, canonical, products, count(*) OVER (PARTITION BY canonical)::BIGINT AS variants
FROM lv QUALIFY count(*) OVER (PARTITION BY canonical) >= 2
