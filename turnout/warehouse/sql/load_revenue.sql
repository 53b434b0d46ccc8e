-- uses: added_records
SELECT * FROM game_revenue
UNION ALL
SELECT id, cell['game_id']::BIGINT, cell['revenue']::BIGINT
FROM added_records WHERE table_name = 'game_revenue'
