SELECT pickup_location, dropoff_location, count(*)::BIGINT AS number_of_trips,
  avg(CAST(net_profit AS DOUBLE) / total_miles) AS avg_profit_per_mile,
  avg(CAST(revenue AS DOUBLE) / total_miles) AS avg_revenue_per_mile,
  avg(CAST(total_cost AS DOUBLE) / total_miles) AS avg_cost_per_mile,
  avg(miles_per_gallon) AS avg_mpg
FROM profit GROUP BY 1, 2
ORDER BY avg_profit_per_mile DESC, pickup_location NULLS FIRST, dropoff_location NULLS FIRST
