SELECT p.load_id, t.n_fuel_stops, t.n_expenses, p.total_cost AS true_cost, f.total_cost AS reported_cost,
  (f.total_cost - p.total_cost)::DECIMAL(38,2) AS overstatement,
  (p.net_profit >= 0) <> (f.net_profit >= 0) AS sign_flips
FROM profit p JOIN profit_fanout f USING (load_id) JOIN child_totals t USING (load_id)
WHERE p.total_cost <> f.total_cost
