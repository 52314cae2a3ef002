SELECT r.role, r.role || chr(10) || coalesce(p.dropoff_location, 'None') AS trip_label,
  p.load_id, p.load_date, p.pickup_location, p.dropoff_location, p.revenue, p.total_miles,
  p.total_fuel_cost, p.total_other_expenses, p.total_cost, p.net_profit, p.cost_per_mile, p.miles_per_gallon
FROM roles r JOIN prof p USING (load_id) ORDER BY r.first_pick
