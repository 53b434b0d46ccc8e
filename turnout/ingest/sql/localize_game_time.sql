-- uses: schedule_competitions, venue_lookup
WITH starts AS MATERIALIZED (
    SELECT DISTINCT game_id, game_dt, venue_id, timezone
    FROM schedule_competitions JOIN venue_lookup USING (venue_name)
    WHERE zone_ok AND game_id IS NOT NULL AND game_dt IS NOT NULL
), clocks AS (
    SELECT *, ((epoch(timezone(timezone, game_dt)) - epoch(game_dt)) / 60)::INT AS ahead,
           timezone('UTC', game_dt) + to_minutes(ahead) AS clock
    FROM starts
)
SELECT game_id, game_dt, venue_id, timezone,
       strftime(clock, '%Y-%m-%dT%H:%M:%S') || if(ahead < 0, '-', '+')
           || printf('%02d:%02d', abs(ahead) // 60, abs(ahead) % 60) AS game_dt_local,
       ahead AS offset_minutes, clock::DATE AS game_date_local, dayname(clock) AS game_dt_dow
FROM clocks
