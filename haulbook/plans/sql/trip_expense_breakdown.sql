SELECT e.category, sum(e.amount)::DECIMAL(38,2) AS amount
FROM expenses e JOIN loads l USING (load_id)
WHERE l.dropoff_location = 'Carden Crossing DC, IN' AND l.load_date = DATE '2023-01-09'
GROUP BY 1 ORDER BY amount, category
