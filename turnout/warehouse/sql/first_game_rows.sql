-- uses: loadable_game_rows
SELECT DISTINCT ON (game_id) * FROM loadable_game_rows ORDER BY row_no
