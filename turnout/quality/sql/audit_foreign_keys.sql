SELECT * FROM (
    SELECT 'teams' AS table_name, 'venue_id' AS column_name, id, venue_id AS missing_value
    FROM teams ANTI JOIN venues USING (venue_id)
    UNION ALL SELECT 'games', 'venue_id', id, venue_id FROM games ANTI JOIN venues USING (venue_id)
    UNION ALL SELECT 'games', 'team_id', id, team_id FROM games ANTI JOIN teams USING (team_id)
    UNION ALL SELECT 'games', 'opponent_team_id', g.id, opponent_team_id
    FROM games g ANTI JOIN teams t ON t.team_id = g.opponent_team_id
    UNION ALL SELECT 'promotions', 'venue_id', id, venue_id
    FROM promotions ANTI JOIN venues USING (venue_id)
    UNION ALL SELECT 'game_revenue', 'game_id', id, game_id
    FROM game_revenue ANTI JOIN games USING (game_id)
) WHERE missing_value IS NOT NULL
