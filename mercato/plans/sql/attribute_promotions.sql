SELECT * FROM sp
