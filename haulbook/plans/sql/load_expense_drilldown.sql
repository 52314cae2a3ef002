SELECT l.load_id, l.load_date, l.dropoff_location, e.expense_date, e.category, e.amount,
  e.description AS item_description, e.notes AS reason_for_expense
FROM expenses e JOIN loads l USING (load_id)
WHERE e.load_id = (SELECT load_id FROM km WHERE trip = '2023-01-09 to Carden Crossing DC, IN')
ORDER BY e.expense_date, e.expense_id
