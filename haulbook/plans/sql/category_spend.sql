SELECT c.category, coalesce(sum(e.amount), 0)::DECIMAL(38,2) AS total_spent
FROM (VALUES ('Food', 1), ('Maintenance', 2)) c(category, ord)
LEFT JOIN expenses e ON e.category = c.category
GROUP BY c.category, c.ord ORDER BY c.ord
