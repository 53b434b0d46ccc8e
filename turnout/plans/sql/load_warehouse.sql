-- uses: added_records
SELECT table_name, id,
       cell[CASE WHEN table_name = 'teams' THEN 'team_id'
                 WHEN table_name IN ('venues', 'promotions') THEN 'venue_id'
                 ELSE 'game_id' END]::BIGINT AS ref_id,
       file_id, record_no
FROM added_records
