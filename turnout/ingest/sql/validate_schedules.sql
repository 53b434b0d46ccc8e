-- uses: schedule_competitions, venue_lookup
WITH findings AS (
    SELECT doc_id, event_pos,
           bool_or(venue_id IS NULL) AS unknown_venue,
           bool_or(NOT zone_ok) AS bad_zone,
           bool_or(NOT paired) AS unpaired,
           bool_or(attendance IS NULL OR neutral_site IS NULL OR home_away IS NULL
                   OR team_id IS NULL OR score IS NULL OR opponent_team_id IS NULL
                   OR opponent_team_abbr IS NULL OR opponent_score IS NULL) AS incomplete
    FROM schedule_competitions LEFT JOIN venue_lookup USING (venue_name) GROUP BY ALL
)
SELECT doc_id, event_pos, abbr,
       CASE WHEN game_dt IS NULL THEN 'bad_date'
            WHEN NOT settled THEN NULL
            WHEN game_id IS NULL OR short_name IS NULL OR competitions IS NULL THEN 'bad_event'
            WHEN unknown_venue THEN 'unknown_venue'
            WHEN bad_zone THEN 'bad_zone'
            WHEN unpaired THEN 'competitors'
            WHEN incomplete THEN 'missing_field' END AS reason
FROM schedule_events LEFT JOIN findings USING (doc_id, event_pos)
WHERE reason IS NOT NULL
