SELECT year(timezone('UTC', game_dt))::INT AS season, count(*) AS game_count,
       count(DISTINCT venue_id) AS venue_count,
       coalesce(sum(attendance) FILTER (attendance > 0), 0)::BIGINT AS total_attendance,
       min(game_dt) AS first_game_dt, max(game_dt) AS last_game_dt
FROM games GROUP BY season
