-- uses: schedule_competitions
SELECT doc_id, event_pos, comp_pos, team_id, team_abbr, score, opponent_team_id, opponent_team_abbr,
       opponent_score, coalesce(home_away = 'home', false) AS home, winner, canceled
FROM schedule_competitions WHERE paired
