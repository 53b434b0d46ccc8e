-- uses: game_facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_dt DESC, game_id DESC) AS back
    FROM game_facts WHERE game_dt IS NOT NULL AND fill IS NOT NULL
), islands AS (
    SELECT *, back - row_number() OVER (PARTITION BY team_id ORDER BY back) AS island
    FROM numbered WHERE crowd >= seats
)
SELECT arg_max(game_id, back) AS first_game_id, team_id, arg_min(game_id, back) AS last_game_id,
       min(game_dt) AS first_game_dt, max(game_dt) AS last_game_dt, count(*) AS game_count,
       min(back) = 1 AS ongoing
FROM islands GROUP BY team_id, island HAVING count(*) >= 3
