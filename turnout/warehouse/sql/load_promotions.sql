-- uses: added_records
SELECT * FROM promotions
UNION ALL
SELECT id, cell['venue_id']::BIGINT, cell['team_abbr'], cell['game_date_local']::DATE,
       cell['event'], cell['short_desc']
FROM added_records WHERE table_name = 'promotions'
