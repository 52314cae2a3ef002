SELECT 'fuel_stops' AS table_name, min(src_row) AS first_src_row, count(*)::BIGINT AS copies, trip
FROM fs GROUP BY trip, stop_date, gallons, total_cost, location, notes HAVING count(*) >= 2
UNION ALL
SELECT 'expenses', min(src_row), count(*)::BIGINT, trip
FROM es GROUP BY trip, expense_date, category, amount, description, notes HAVING count(*) >= 2
