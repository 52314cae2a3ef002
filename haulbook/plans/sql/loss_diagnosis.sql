SELECT load_id, dropoff_location, revenue, total_cost, total_fuel_cost, total_other_expenses
FROM (SELECT * FROM profit ORDER BY net_profit, load_date DESC, load_id LIMIT 1)
WHERE net_profit < 0
