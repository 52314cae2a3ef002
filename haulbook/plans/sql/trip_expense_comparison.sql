SELECT r.role, r.role || chr(10) || coalesce(p.dropoff_location, 'None') AS trip_label, p.load_id, c.category,
  coalesce((SELECT sum(amount) FROM expenses e WHERE e.load_id = p.load_id AND e.category = c.category), 0)::DECIMAL(38,2) AS amount,
  c.category_total
FROM roles r JOIN prof p USING (load_id), (
  SELECT category, sum(amount)::DECIMAL(38,2) AS category_total
  FROM expenses WHERE load_id IN (SELECT load_id FROM roles) GROUP BY category
) c
WHERE r.load_id IN (SELECT load_id FROM expenses)
ORDER BY c.category_total DESC, c.category, trip_label
