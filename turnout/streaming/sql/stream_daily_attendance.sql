-- uses: first_game_rows
SELECT venue_id, timezone('UTC', game_dt)::DATE AS game_day,
       count(*) FILTER (NOT late) AS game_count,
       coalesce(sum(attendance) FILTER (NOT late AND attendance > 0), 0)::BIGINT
           AS total_attendance,
       count(*) FILTER (late) AS late_games
FROM (SELECT *, landed_at > game_dt + INTERVAL 168 HOUR AS late FROM first_game_rows)
WHERE game_dt IS NOT NULL GROUP BY ALL
