-- uses: first_game_rows
SELECT p.id AS promotion_id, g.game_id,
       CASE WHEN p.short_desc <> '' THEN p.short_desc ELSE p.event END AS event,
       g.attendance, g.attendance / nullif(v.capacity, 0) AS attendance_pct, g.winner,
       g.score - g.opponent_score AS run_diff
FROM promotions p
JOIN venues v USING (venue_id)
JOIN first_game_rows g
  ON g.team_abbr = p.team_abbr AND left(g.game_dt_local, 10) = p.game_date_local::TEXT
