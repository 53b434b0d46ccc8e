SELECT * FROM games WHERE attendance = 0 AND canceled IS FALSE
