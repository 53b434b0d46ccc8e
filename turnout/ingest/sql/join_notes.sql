-- uses: schedule_competitions
SELECT doc_id, event_pos, comp_pos, game_id, notes
FROM schedule_competitions WHERE notes IS NOT NULL
