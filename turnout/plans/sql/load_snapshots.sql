-- uses: sound_home_games, scan_schedules, load_promotions, load_revenue
WITH new_teams AS (
    SELECT DISTINCT ON (team_id) * FROM build_dimensions ANTI JOIN teams USING (team_id)
    WHERE team_id IS NOT NULL ORDER BY seq
), new_venues AS (
    SELECT DISTINCT ON (venue_id) * FROM build_dimensions ANTI JOIN venues USING (venue_id)
    WHERE venue_id IS NOT NULL ORDER BY seq
), new_games AS (
    SELECT DISTINCT ON (game_id) *
    FROM sound_home_games
    SEMI JOIN scan_schedules USING (doc_id)
    ANTI JOIN games USING (game_id)
    JOIN (SELECT abbr AS team_abbr, min(seq) AS seq FROM build_dimensions GROUP BY abbr)
        USING (team_abbr)
    ORDER BY seq, event_pos
), added AS (
    SELECT 'teams' AS table_name,
           (SELECT coalesce(max(id), 0) FROM teams) + row_number() OVER (ORDER BY seq) AS id,
           [team_id::TEXT, team_name, abbr, full_name, location, venue_id::TEXT] AS fields
    FROM new_teams
    UNION ALL
    SELECT 'venues', (SELECT coalesce(max(id), 0) FROM venues) + row_number() OVER (ORDER BY seq),
           [venue_id::TEXT, venue_name, capacity::TEXT, indoor::INT::TEXT, grass::INT::TEXT, city,
            state, zipcode]
    FROM new_venues
    UNION ALL
    SELECT 'games',
           (SELECT coalesce(max(id), 0) FROM games) + row_number() OVER (ORDER BY seq, event_pos),
           [game_id::TEXT,
            replace(strftime(timezone('UTC', game_dt), '%Y-%m-%dT%H:%M:%SZ'), ':00Z', 'Z'),
            short_name, notes, venue_id::TEXT, game_dt_local, game_dt_dow, attendance::TEXT,
            neutral_site::INT::TEXT, team_id::TEXT, team_abbr, score::TEXT, opponent_team_id::TEXT,
            opponent_team_abbr, opponent_score::TEXT, winner::INT::TEXT, canceled::INT::TEXT]
    FROM new_games
    UNION ALL
    SELECT 'promotions', id, [venue_id::TEXT, team_abbr, game_date_local::TEXT, event, short_desc]
    FROM load_promotions ANTI JOIN promotions USING (id)
    UNION ALL
    SELECT 'game_revenue', id, [game_id::TEXT, revenue::TEXT]
    FROM load_revenue ANTI JOIN game_revenue USING (id)
)
SELECT table_name, id, array_to_string(list_transform(fields, lambda field: CASE
           WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
           ELSE coalesce(field, '') END), ',') AS csv_record
FROM added
