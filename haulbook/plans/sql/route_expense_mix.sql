SELECT l.pickup_location, l.dropoff_location, e.category, count(*)::BIGINT AS expense_rows,
  count(DISTINCT e.load_id)::BIGINT AS loads, sum(e.amount)::DECIMAL(38,2) AS total_spent
FROM expenses e JOIN loads l USING (load_id) GROUP BY 1, 2, 3
