-- uses: first_game_rows
SELECT (SELECT coalesce(max(id), 0) FROM games) + row_number() OVER (ORDER BY row_no) AS id,
       * EXCLUDE (row_no, landed_at)
FROM first_game_rows ANTI JOIN games USING (game_id)
