SELECT p.id AS promotion_id, g.game_id, p.team_abbr, p.game_date_local, p.venue_id,
       CASE WHEN p.short_desc <> '' THEN p.short_desc ELSE p.event END AS event
FROM promotions p
JOIN games g ON g.team_abbr = p.team_abbr AND left(g.game_dt_local, 10) = p.game_date_local::TEXT
WHERE p.venue_id IN (SELECT venue_id FROM venues)
