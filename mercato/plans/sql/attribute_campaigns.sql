SELECT * FROM sc
