SELECT * FROM clean_exp
