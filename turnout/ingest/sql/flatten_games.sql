-- uses: schedule_competitions
SELECT doc_id, event_pos, comp_pos, abbr, game_id, game_dt, short_name, notes, venue_name,
       attendance, neutral_site, settled
FROM schedule_competitions
