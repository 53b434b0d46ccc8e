-- uses: schedule_competitions
SELECT doc_id, event_pos, comp_pos, abbr, game_id, competitor_count
FROM schedule_competitions WHERE settled AND NOT paired
