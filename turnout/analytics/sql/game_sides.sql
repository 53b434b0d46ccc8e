-- uses: game_facts
SELECT game_id, game_dt, season, crowd, fill, true AS at_home, team_id,
       score AS scored, opponent_score AS conceded
FROM game_facts WHERE played
UNION ALL
SELECT game_id, game_dt, season, crowd, fill, false, opponent_team_id, opponent_score, score
FROM game_facts WHERE played
