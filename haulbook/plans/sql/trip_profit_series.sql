SELECT dropoff_location || ' (' || strftime(load_date, '%m-%d') || ')' AS trip_label,
  CAST(sum(net_profit) AS DOUBLE) / count(*) AS net_profit
FROM profit WHERE dropoff_location IS NOT NULL GROUP BY 1
