SELECT pickup_location, dropoff_location, strftime(load_date, '%Y-%m') AS month, count(*)::BIGINT AS trips,
  sum(total_miles)::BIGINT AS total_miles, sum(revenue)::DECIMAL(38,2) AS revenue,
  sum(total_cost)::DECIMAL(38,2) AS total_cost, sum(net_profit)::DECIMAL(38,2) AS net_profit,
  CAST(sum(net_profit) AS DOUBLE) / sum(total_miles) AS profit_per_mile
FROM profit GROUP BY 1, 2, 3
