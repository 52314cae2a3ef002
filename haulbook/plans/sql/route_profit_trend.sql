, months AS (
  SELECT pickup_location, dropoff_location, date_trunc('month', load_date)::DATE AS m, count(*)::BIGINT AS trips,
    avg(CAST(net_profit AS DOUBLE) / total_miles) AS per_mile
  FROM profit GROUP BY 1, 2, 3
)
SELECT a.pickup_location, a.dropoff_location, strftime(a.m, '%Y-%m') AS month, a.trips, b.trips AS previous_trips,
  a.per_mile AS avg_profit_per_mile, b.per_mile AS previous_avg_profit_per_mile, a.per_mile - b.per_mile AS change
FROM months a JOIN months b ON a.pickup_location IS NOT DISTINCT FROM b.pickup_location
  AND a.dropoff_location IS NOT DISTINCT FROM b.dropoff_location AND b.m + INTERVAL 1 MONTH = a.m
