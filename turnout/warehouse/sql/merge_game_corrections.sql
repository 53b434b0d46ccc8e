-- uses: append_new_games
WITH latest AS (
    SELECT DISTINCT ON (game_id) * EXCLUDE (row_no, landed_at)
    FROM loadable_game_rows ORDER BY row_no DESC
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * EXCLUDE (id) FROM games
)
SELECT *, 'unchanged' AS merge_action FROM games ANTI JOIN changed USING (game_id)
UNION ALL
SELECT g.id, c.*, 'updated' FROM changed c JOIN games g USING (game_id)
UNION ALL
SELECT a.id, c.*, 'inserted' FROM changed c JOIN append_new_games a USING (game_id)
