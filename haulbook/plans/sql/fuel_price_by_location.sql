SELECT location, count(*)::BIGINT AS stops, sum(gallons)::DECIMAL(38,3) AS gallons,
  sum(total_cost)::DECIMAL(38,2) AS total_cost, CAST(sum(total_cost) AS DOUBLE) / CAST(sum(gallons) AS DOUBLE) AS price_per_gallon
FROM fuel_stops GROUP BY 1 ORDER BY price_per_gallon DESC, location NULLS FIRST
