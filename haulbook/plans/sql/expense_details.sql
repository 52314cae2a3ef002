SELECT l.load_id, l.load_date, l.dropoff_location, e.expense_date, e.category, e.amount,
  e.description AS item_description, e.notes AS reason_for_expense
FROM expenses e JOIN loads l USING (load_id)
ORDER BY l.load_date, e.expense_date, e.expense_id
