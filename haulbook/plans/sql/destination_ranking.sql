, routes AS (
  SELECT pickup_location, dropoff_location, avg(CAST(net_profit AS DOUBLE) / total_miles) AS p
  FROM profit GROUP BY 1, 2
)
SELECT dropoff_location, avg(p) AS avg_profit_per_mile FROM routes
WHERE dropoff_location IS NOT NULL GROUP BY 1 ORDER BY avg_profit_per_mile DESC, dropoff_location
