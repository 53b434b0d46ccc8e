-- uses: typed_game_records
SELECT row_number() OVER (ORDER BY file_id, record_no) AS id, * EXCLUDE (file_id, record_no)
FROM (SELECT DISTINCT ON (game_id) * FROM typed_game_records ORDER BY file_id, record_no)
