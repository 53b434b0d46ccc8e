SELECT row_number() OVER (ORDER BY row_no) AS id, row_no, game_id FROM incoming_games
