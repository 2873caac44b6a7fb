SELECT * FROM infection
