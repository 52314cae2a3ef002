SELECT l.load_id, l.load_date, l.dropoff_location, t.n_fuel_stops > 0 AS has_fuel, t.n_expenses > 0 AS has_expenses
FROM loads l JOIN child_totals t USING (load_id)
WHERE NOT (t.n_fuel_stops > 0 AND t.n_expenses > 0)
