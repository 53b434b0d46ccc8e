-- uses: scan_team_details, extract_teams, apply_corrections
SELECT row_number() OVER (ORDER BY source, league_id, team_pos, line_no) AS seq, source, team_id,
       team_name, abbr, full_name, location, venue_id, venue_name, capacity, indoor, grass, city,
       state, zipcode
FROM (
    SELECT 'feed' AS source, league_id, team_pos, t.* EXCLUDE (doc_id, venue_id), v.*
    FROM scan_team_details JOIN extract_teams t USING (doc_id)
    JOIN apply_corrections v USING (doc_id)
    UNION ALL BY NAME
    SELECT 'manual' AS source, name AS venue_name, * FROM manual_venues
)
