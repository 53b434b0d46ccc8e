-- uses: current_timezones
SELECT game_id, venue_id, timezone FROM games LEFT JOIN current_timezones USING (venue_id)
