SELECT * FROM profit_fanout ORDER BY load_date DESC, load_id
