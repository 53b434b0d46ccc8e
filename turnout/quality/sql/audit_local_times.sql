-- uses: current_timezones, zone_names
WITH clocks AS (
    SELECT game_id, venue_id, timezone, game_dt_local, game_dt_dow,
           ((epoch(timezone(z.name, game_dt)) - epoch(game_dt)) / 60)::INT AS ahead,
           timezone('UTC', game_dt) + to_minutes(ahead) AS clock
    FROM games LEFT JOIN current_timezones USING (venue_id)
    LEFT JOIN zone_names z ON z.name = timezone
    WHERE game_dt IS NOT NULL
)
SELECT game_id, venue_id, timezone, if(clock IS NULL, 'no_zone', 'differs') AS problem,
       game_dt_local, game_dt_dow,
       strftime(clock, '%Y-%m-%dT%H:%M:%S') || if(ahead < 0, '-', '+')
           || printf('%02d:%02d', abs(ahead) // 60, abs(ahead) % 60) AS expected_local,
       dayname(clock) AS expected_dow
FROM clocks
WHERE (game_dt_local = expected_local AND game_dt_dow = expected_dow) IS NOT TRUE
