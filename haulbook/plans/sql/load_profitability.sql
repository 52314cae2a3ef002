SELECT * FROM profit ORDER BY load_date DESC, load_id
