, totals AS (SELECT category, sum(amount)::DECIMAL(38,2) AS total_spent FROM expenses GROUP BY category)
SELECT category, total_spent,
  CASE WHEN (SELECT sum(total_spent) FROM totals) <> 0
       THEN CAST(total_spent AS DOUBLE) * 100.0 / CAST((SELECT sum(total_spent) FROM totals) AS DOUBLE) END AS share_pct
FROM totals
