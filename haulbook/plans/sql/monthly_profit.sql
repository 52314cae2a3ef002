SELECT strftime(load_date, '%Y-%m') AS month, count(*)::BIGINT AS loads, sum(total_miles)::BIGINT AS total_miles,
  sum(revenue)::DECIMAL(38,2) AS revenue, sum(total_fuel_cost)::DECIMAL(38,2) AS fuel_cost,
  sum(total_other_expenses)::DECIMAL(38,2) AS other_expenses, sum(net_profit)::DECIMAL(38,2) AS net_profit
FROM profit GROUP BY 1 ORDER BY 1
