WITH texts AS (
    SELECT game_id, [
        game_id::TEXT,
        replace(strftime(timezone('UTC', game_dt), '%Y-%m-%dT%H:%M:%SZ'), ':00Z', 'Z'),
        short_name, notes, venue_id::TEXT, game_dt_local, game_dt_dow, attendance::TEXT,
        neutral_site::INT::TEXT, team_id::TEXT, team_abbr, score::TEXT, opponent_team_id::TEXT,
        opponent_team_abbr, opponent_score::TEXT, winner::INT::TEXT, canceled::INT::TEXT
    ] AS fields
    FROM games
)
SELECT game_id, array_to_string(list_transform(fields, lambda field: CASE
           WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
           ELSE coalesce(field, '') END), ',') AS csv_record
FROM texts
