-- uses: sound_records
SELECT file_id, record_no,
       cell['game_id']::BIGINT AS game_id,
       regexp_replace(cell['game_dt'], '(T\d\d:\d\d)([Z+-])', '\1:00\2')::TIMESTAMPTZ AS game_dt,
       cell['short_name'] AS short_name,
       cell['notes'] AS notes,
       cell['venue_id']::BIGINT AS venue_id,
       cell['game_dt_local'] AS game_dt_local,
       cell['game_dt_dow'] AS game_dt_dow,
       cell['attendance']::BIGINT AS attendance,
       cell['neutral_site']::BOOLEAN AS neutral_site,
       cell['team_id']::BIGINT AS team_id,
       cell['team_abbr'] AS team_abbr,
       cell['score']::BIGINT AS score,
       cell['opponent_team_id']::BIGINT AS opponent_team_id,
       cell['opponent_team_abbr'] AS opponent_team_abbr,
       cell['opponent_score']::BIGINT AS opponent_score,
       cell['winner']::BOOLEAN AS winner,
       cell['canceled']::BOOLEAN AS canceled
FROM sound_records WHERE table_name = 'games'
