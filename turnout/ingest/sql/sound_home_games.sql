-- uses: validate_schedules, localize_game_time
SELECT DISTINCT ON (doc_id, event_pos)
       game_id, game_dt, short_name, notes, venue_id, game_dt_local, game_dt_dow, attendance,
       neutral_site, team_id, team_abbr, score, opponent_team_id, opponent_team_abbr,
       opponent_score, winner, canceled, doc_id, event_pos
FROM schedule_competitions
ANTI JOIN validate_schedules USING (doc_id, event_pos)
JOIN venue_lookup USING (venue_name)
JOIN localize_game_time USING (game_id, game_dt, venue_id)
WHERE settled AND home_away = 'home' AND abbr IN (SELECT abbr FROM build_dimensions)
ORDER BY comp_pos DESC
