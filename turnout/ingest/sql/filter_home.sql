-- uses: schedule_competitions
SELECT doc_id, event_pos, comp_pos, game_id, team_id, team_abbr, score, opponent_team_id,
       opponent_team_abbr, opponent_score
FROM schedule_competitions WHERE paired AND home_away = 'home'
