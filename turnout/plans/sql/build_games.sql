-- uses: sound_home_games, scan_schedules
SELECT * EXCLUDE (doc_id, event_pos) FROM sound_home_games SEMI JOIN scan_schedules USING (doc_id)
