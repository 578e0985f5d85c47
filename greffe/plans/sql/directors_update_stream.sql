SELECT * FROM directors_update
