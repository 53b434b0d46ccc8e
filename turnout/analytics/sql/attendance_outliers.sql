-- uses: game_facts
WITH centred AS (
    SELECT game_id, venue_id, season, attendance, median(attendance) OVER w AS median_attendance
    FROM game_facts WHERE season IS NOT NULL AND crowd IS NOT NULL
    WINDOW w AS (PARTITION BY venue_id, season) QUALIFY count(*) OVER w >= 10
)
SELECT *,
       median(abs(attendance - median_attendance)) OVER (PARTITION BY venue_id, season)
           AS median_deviation,
       if(attendance > median_attendance, 'high', 'low') AS direction
FROM centred
QUALIFY median_deviation > 0 AND abs(attendance - median_attendance) > 5 * median_deviation
