SELECT * FROM incoming_games
WHERE game_id IS NOT NULL AND venue_id IS NOT NULL AND team_id IS NOT NULL
