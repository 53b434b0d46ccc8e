SELECT 'teams' AS table_name, id, [team_id::TEXT] AS row_key FROM teams
UNION ALL SELECT 'venues', id, [venue_id::TEXT] FROM venues
UNION ALL SELECT 'games', id, [game_id::TEXT] FROM games
UNION ALL SELECT 'promotions', id, [team_abbr, game_date_local::TEXT, event] FROM promotions
UNION ALL SELECT 'game_revenue', id, [game_id::TEXT] FROM game_revenue
