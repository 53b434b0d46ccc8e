-- uses: build_dimensions
WITH fed_teams AS (
    SELECT DISTINCT ON (team_id) *, team_name AS name FROM build_dimensions ORDER BY seq
), fed_venues AS (
    SELECT DISTINCT ON (venue_id) *, venue_name AS name FROM build_dimensions ORDER BY seq
), pairs AS (
    SELECT 'teams' AS table_name, s.team_id AS ref_id, to_json(s) AS was, to_json(f) AS fed,
           unnest(['name', 'abbr', 'full_name', 'location', 'venue_id']) AS column_name
    FROM teams s JOIN fed_teams f ON f.team_id = s.team_id
    UNION ALL
    SELECT 'venues', s.venue_id, to_json(s), to_json(f),
           unnest(['name', 'capacity', 'indoor', 'grass', 'city', 'state', 'zipcode'])
    FROM venues s JOIN fed_venues f ON f.venue_id = s.venue_id
)
SELECT table_name, ref_id, column_name,
       was ->> column_name AS stored_value, fed ->> column_name AS current_value
FROM pairs WHERE stored_value IS DISTINCT FROM current_value
