SELECT p.load_id, p.dropoff_location, p.total_miles, p.revenue, p.total_cost, p.net_profit,
  round_even(CAST(p.net_profit AS DOUBLE) / p.total_miles * 100, 0) / 100 AS profit_per_mile,
  round_even(CAST(p.total_cost AS DOUBLE) / p.total_miles * 100, 0) / 100 AS expenses_per_mile
FROM roles r JOIN prof p USING (load_id) ORDER BY r.first_pick
