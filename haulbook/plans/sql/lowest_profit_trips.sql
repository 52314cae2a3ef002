SELECT load_id, net_profit FROM profit ORDER BY net_profit, load_id LIMIT 5
