-- uses: first_game_rows
WITH marked AS (
    SELECT *, coalesce(game_dt >= lag(game_dt) OVER w + INTERVAL 96 HOUR, true) AS opens
    FROM first_game_rows WHERE game_dt IS NOT NULL
    WINDOW w AS (PARTITION BY team_id ORDER BY game_dt, game_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY team_id ORDER BY game_dt, game_id) AS stand
    FROM marked
)
SELECT team_id, min(game_dt) AS first_game_dt, max(game_dt) AS last_game_dt, count(*) AS game_count,
       coalesce(sum(attendance) FILTER (attendance > 0), 0)::BIGINT AS total_attendance
FROM numbered GROUP BY team_id, stand
