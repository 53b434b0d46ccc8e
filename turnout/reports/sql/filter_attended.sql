SELECT * FROM games WHERE attendance > 0
