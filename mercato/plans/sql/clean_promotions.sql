SELECT * FROM promos
