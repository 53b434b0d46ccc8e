-- uses: sound_home_games
SELECT DISTINCT ON (game_id) * EXCLUDE (event_pos) FROM sound_home_games ORDER BY doc_id, event_pos
