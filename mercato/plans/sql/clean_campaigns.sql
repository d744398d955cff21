SELECT * FROM camps
