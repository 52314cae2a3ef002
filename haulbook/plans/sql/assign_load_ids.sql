SELECT src_row, load_id FROM nl
