-- The games with the derived values that most analyses share.
SELECT g.*,
       year(timezone('UTC', game_dt))::INT AS season,
       try_cast(regexp_extract(game_dt_local, '^\d{4}-\d\d-\d\d') AS DATE) AS local_date,
       CASE WHEN attendance > 0 THEN attendance END AS crowd,
       CASE WHEN capacity > 0 THEN capacity END AS seats,
       crowd / seats AS fill,
       game_dt IS NOT NULL AND abs(score) + abs(opponent_score) > 0
           AND opponent_team_id <> team_id AS played
FROM games g LEFT JOIN venues USING (venue_id)
