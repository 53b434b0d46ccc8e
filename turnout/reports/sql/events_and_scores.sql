-- uses: join_promotions
SELECT p.promotion_id AS id, p.venue_id, v.name, g.game_dt_local, g.game_dt_dow, p.event,
       g.attendance, v.capacity, g.attendance / nullif(v.capacity, 0) AS attendance_pct,
       p.team_abbr, g.opponent_team_abbr, g.winner, g.score, g.opponent_score,
       g.score - g.opponent_score AS run_diff
FROM join_promotions p JOIN venues v USING (venue_id) JOIN games g USING (game_id)
