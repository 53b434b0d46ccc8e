-- uses: schedule_events
SELECT doc_id, event_pos, game_id, game_dt FROM schedule_events WHERE settled
