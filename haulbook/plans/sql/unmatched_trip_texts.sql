, counts AS (
  SELECT trip, count(*) FILTER (WHERE table_name = 'fuel_stops')::BIGINT AS fuel_rows,
    count(*) FILTER (WHERE table_name = 'expenses')::BIGINT AS expense_rows
  FROM orphans GROUP BY trip
),
near AS (SELECT lower(trim(trip)) AS folded, min(trip) AS near_key FROM km GROUP BY 1)
SELECT c.trip, c.fuel_rows, c.expense_rows, n.near_key
FROM counts c LEFT JOIN near n ON lower(trim(c.trip)) = n.folded
ORDER BY c.fuel_rows + c.expense_rows DESC, c.trip NULLS FIRST
