, skipped AS (
  SELECT date_trunc('month', stop_date)::DATE AS month, total_cost AS cost FROM fl WHERE valid AND load_id IS NULL
  UNION ALL
  SELECT date_trunc('month', expense_date)::DATE, amount FROM el WHERE valid AND load_id IS NULL
),
trips AS (SELECT load_id, load_date, total_miles, net_profit, date_trunc('month', load_date)::DATE AS month FROM profit),
load_months AS (SELECT month, sum(total_miles)::HUGEINT AS miles FROM trips GROUP BY month),
placed AS (
  SELECT coalesce(max(m.month), (SELECT min(month) FROM load_months)) AS month, s.cost
  FROM (SELECT month, sum(cost) AS cost FROM skipped GROUP BY month) s
  LEFT JOIN load_months m ON m.month <= s.month GROUP BY s.month, s.cost
),
pools AS (SELECT month, (sum(cost) * 100)::HUGEINT AS cents FROM placed GROUP BY month),
exact AS (
  SELECT t.*, coalesce(p.cents, 0) AS cents, coalesce(p.cents, 0) * t.total_miles // m.miles AS share,
    coalesce(p.cents, 0) * t.total_miles % m.miles AS cut
  FROM trips t JOIN load_months m USING (month) LEFT JOIN pools p USING (month)
),
dealt AS (
  SELECT *, share + (row_number() OVER (PARTITION BY month ORDER BY cut DESC, load_id)
    <= cents - sum(share) OVER (PARTITION BY month))::INTEGER AS own
  FROM exact
)
SELECT load_id, load_date, net_profit, (own::DECIMAL(30,0) * 0.01)::DECIMAL(38,2) AS shared_cost,
  (net_profit - own::DECIMAL(30,0) * 0.01)::DECIMAL(38,2) AS full_profit
FROM dealt
