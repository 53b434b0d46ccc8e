-- uses: build_games, venue_history
SELECT DISTINCT g.game_id, g.game_dt, g.venue_id, g.attendance, h.version_no, h.capacity,
       g.attendance / nullif(h.capacity, 0) AS attendance_ratio
FROM build_games g
LEFT JOIN venue_history h
       ON h.venue_id = g.venue_id
      AND (h.version_no = 1 OR h.valid_from <= g.game_dt)
      AND (h.valid_to IS NULL OR g.game_dt < h.valid_to)
