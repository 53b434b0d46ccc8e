-- uses: scan_csv_table
WITH layouts (table_name, known, required) AS (VALUES
    ('teams', ['team_id', 'name', 'abbr', 'full_name', 'location', 'venue_id'], ['team_id']),
    ('venues', ['venue_id', 'name', 'capacity', 'indoor', 'grass', 'city', 'state', 'zipcode'],
     ['venue_id']),
    ('games', ['game_id', 'game_dt', 'short_name', 'notes', 'venue_id', 'game_dt_local',
               'game_dt_dow', 'attendance', 'neutral_site', 'team_id', 'team_abbr', 'score',
               'opponent_team_id', 'opponent_team_abbr', 'opponent_score', 'winner', 'canceled'],
     ['game_id', 'venue_id', 'team_id']),
    ('promotions', ['venue_id', 'team_abbr', 'game_date_local', 'event', 'short_desc'],
     ['venue_id']),
    ('game_revenue', ['game_id', 'revenue'], ['game_id'])
), contents AS (
    SELECT file_id, record_no, list(column_name) AS filled, bool_and(CASE
        WHEN regexp_matches(column_name, '_id$|score$|^(capacity|attendance|revenue)$')
            THEN regexp_full_match(field_value, '-?\d+')
             AND try_cast(field_value AS BIGINT) IS NOT NULL
        WHEN column_name IN ('indoor', 'grass', 'neutral_site', 'winner', 'canceled')
            THEN field_value IN ('True', 'False', '1', '0')
        WHEN column_name = 'game_date_local'
            THEN regexp_full_match(field_value, '\d{4}-\d\d-\d\d')
             AND try_cast(field_value AS DATE) IS NOT NULL
        WHEN column_name = 'game_dt'
            THEN regexp_full_match(field_value,
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]\d\d:[0-5]\d)')
             AND try_cast(left(field_value, 10) AS DATE) IS NOT NULL
        ELSE true END) AS fits
    FROM scan_csv_table WHERE field_value IS NOT NULL GROUP BY ALL
)
SELECT file_id, record_no, table_name,
       CASE WHEN known IS NULL OR NOT list_has_all(known, header)
              OR list_unique(header) < len(header) THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN NOT fits THEN 'bad_value'
            WHEN NOT list_has_all(coalesce(filled, []), required) THEN 'missing_key' END AS reason
FROM csv_lines LEFT JOIN layouts USING (table_name) LEFT JOIN contents USING (file_id, record_no)
WHERE reason IS NOT NULL
