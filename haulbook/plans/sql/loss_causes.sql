, costs AS (
  SELECT load_id, category, sum(amount)::DECIMAL(38,2) AS amount FROM expenses GROUP BY load_id, category
  UNION ALL SELECT load_id, NULL, total_fuel_cost FROM profit
),
largest AS (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY amount DESC, category NULLS FIRST) AS place FROM costs WHERE amount <> 0
)
SELECT p.load_id, p.load_date, p.dropoff_location, p.net_profit,
  CASE WHEN c.load_id IS NULL THEN NULL WHEN c.category IS NULL THEN 'fuel' ELSE 'expense' END AS cause,
  c.category, c.amount AS cause_amount, coalesce(p.net_profit + c.amount >= 0, false) AS sunk_by_cause
FROM profit p LEFT JOIN largest c ON c.load_id = p.load_id AND c.place = 1
WHERE p.net_profit < 0
