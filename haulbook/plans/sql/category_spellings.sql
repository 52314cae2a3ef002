, per_text AS (
  SELECT category, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS folded, count(*)::BIGINT AS expense_rows,
    sum(amount)::DECIMAL(38,2) AS total_spent
  FROM expenses WHERE category IS NOT NULL GROUP BY category
)
SELECT folded, category, expense_rows, total_spent FROM per_text
WHERE folded IN (SELECT folded FROM per_text GROUP BY folded HAVING count(*) >= 2)
