SELECT * FROM (
  SELECT 'most' AS kind, load_id, load_date, dropoff_location, net_profit FROM profit
  ORDER BY net_profit DESC, load_date DESC, load_id LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'least', load_id, load_date, dropoff_location, net_profit FROM profit
  ORDER BY net_profit, load_date DESC, load_id LIMIT 1)
