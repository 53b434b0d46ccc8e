SELECT game_id, venue_id, attendance, count(*) OVER w AS recent_games,
       avg(attendance) OVER w AS recent_avg, max(attendance) OVER w AS recent_max,
       attendance / recent_avg AS ratio_to_recent
FROM games WHERE game_dt IS NOT NULL AND attendance > 0
WINDOW w AS (PARTITION BY venue_id ORDER BY epoch_us(game_dt)
             RANGE BETWEEN 720 * 3600000000 PRECEDING AND 1 PRECEDING)
