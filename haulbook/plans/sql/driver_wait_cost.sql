SELECT pickup_location, dropoff_location, count(*)::BIGINT AS trips, sum(revenue)::DECIMAL(38,2) AS revenue,
  sum(total_miles) / 50.0::DOUBLE AS drive_hours, coalesce(sum(wait_time_hours), 0)::DECIMAL(38,2) AS wait_hours,
  sum(revenue)::DOUBLE / (sum(total_miles) / 50.0::DOUBLE) AS revenue_per_driving_hour,
  CASE WHEN sum(total_miles) / 50.0::DOUBLE + coalesce(sum(wait_time_hours), 0) > 0
    THEN sum(revenue)::DOUBLE / (sum(total_miles) / 50.0::DOUBLE + coalesce(sum(wait_time_hours), 0)::DOUBLE) END AS revenue_per_hour
FROM loads GROUP BY pickup_location, dropoff_location
