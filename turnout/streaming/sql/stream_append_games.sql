-- uses: first_game_rows
SELECT * EXCLUDE (row_no, landed_at), row_no, landed_at
FROM first_game_rows ANTI JOIN games USING (game_id)
