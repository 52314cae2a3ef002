SELECT * FROM clean_loads
