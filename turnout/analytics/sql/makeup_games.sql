-- uses: game_facts
SELECT DISTINCT ON (c.game_id) c.game_id, c.team_id, c.opponent_team_id,
       m.game_id AS makeup_game_id, m.attendance AS makeup_attendance,
       (epoch_us(m.game_dt) - epoch_us(c.game_dt)) // 3600000000 AS hours_later
FROM game_facts c
LEFT JOIN game_facts m
       ON m.team_id = c.team_id AND m.opponent_team_id = c.opponent_team_id
      AND m.season = c.season AND m.game_dt > c.game_dt AND NOT m.canceled
WHERE c.canceled AND c.game_dt IS NOT NULL
ORDER BY m.game_dt, m.game_id
