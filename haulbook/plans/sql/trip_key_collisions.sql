, children AS (
  SELECT load_id, count(*)::BIGINT AS n FROM (SELECT load_id FROM fuel_stops UNION ALL SELECT load_id FROM expenses) GROUP BY load_id
)
SELECT nl.trip, nl.load_id, nl.src_row, nl.load_id = km.load_id AS is_winner, coalesce(c.n, 0)::BIGINT AS children
FROM nl JOIN km ON nl.trip = km.trip LEFT JOIN children c ON c.load_id = nl.load_id
WHERE km.n_loads >= 2
