-- uses: loadable_game_rows
WITH figures AS (
    SELECT row_no, game_id, landed_at, attendance FROM loadable_game_rows
    UNION ALL SELECT NULL, game_id, NULL, attendance FROM games
), changes AS (
    SELECT row_no, game_id, landed_at, lag(attendance) OVER w AS old_attendance,
           attendance AS new_attendance
    FROM figures WINDOW w AS (PARTITION BY game_id ORDER BY row_no NULLS FIRST)
    QUALIFY row_number() OVER w > 1 AND old_attendance IS DISTINCT FROM new_attendance
)
SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY row_no)::INT AS revision_no FROM changes
