SELECT game_id, r.id, r.revenue, g.* EXCLUDE (id, game_id)
FROM game_revenue r JOIN games g USING (game_id)
