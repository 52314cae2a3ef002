SELECT * FROM (
  SELECT 'fuel_stops' AS table_name, f.fuel_id AS row_id, f.load_id, l.load_date, f.stop_date AS child_date,
    CAST(f.stop_date - l.load_date AS INTEGER) AS days_after
  FROM fuel_stops f JOIN loads l USING (load_id)
  UNION ALL
  SELECT 'expenses', e.expense_id, e.load_id, l.load_date, e.expense_date, CAST(e.expense_date - l.load_date AS INTEGER)
  FROM expenses e JOIN loads l USING (load_id)
) WHERE days_after < 0 OR days_after > 30
