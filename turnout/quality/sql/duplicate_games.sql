SELECT game_id, first(game_id) OVER w AS kept_game_id, count(*) OVER w AS copies,
       attendance IS NOT DISTINCT FROM first(attendance) OVER w AS same_attendance
FROM games WHERE opponent_team_id IS NOT NULL AND game_dt IS NOT NULL
WINDOW w AS (PARTITION BY team_id, opponent_team_id, game_dt ORDER BY id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY id > min(id) OVER w
