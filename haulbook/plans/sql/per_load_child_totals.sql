SELECT load_id, n_fuel_stops, fuel_cost, gallons, n_expenses, other_expenses FROM child_totals
