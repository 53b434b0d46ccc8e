-- uses: schedule_competitions, venue_lookup
SELECT doc_id, event_pos, comp_pos, venue_name, venue_id
FROM schedule_competitions LEFT JOIN venue_lookup USING (venue_name)
