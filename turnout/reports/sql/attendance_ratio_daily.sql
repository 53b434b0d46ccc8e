SELECT g.game_dt, g.game_dt_dow, v.venue_id, t.team_id, v.name AS venue_name, t.name AS team_name,
       g.opponent_team_abbr, t.abbr, g.attendance, v.capacity,
       g.attendance / nullif(v.capacity, 0) AS attendance_ratio
FROM games g JOIN venues v USING (venue_id) JOIN teams t USING (venue_id)
