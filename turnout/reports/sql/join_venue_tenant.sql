SELECT g.game_id, g.team_id AS home_team_id, venue_id, v.name AS venue_name, v.capacity,
       t.team_id, t.name AS team_name, t.abbr
FROM games g JOIN venues v USING (venue_id) JOIN teams t USING (venue_id)
