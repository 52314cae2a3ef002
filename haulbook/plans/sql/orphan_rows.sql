SELECT * FROM orphans
