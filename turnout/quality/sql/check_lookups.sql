-- uses: schedule_competitions, venue_lookup
SELECT venue_name,
       CASE WHEN venue_id IS NULL THEN 'unknown_venue' WHEN timezone IS NULL THEN 'no_zone'
            ELSE 'bad_zone' END AS problem,
       venue_id, timezone, count(DISTINCT game_id) AS game_count,
       min(game_dt) AS first_game_dt, max(game_dt) AS last_game_dt
FROM schedule_competitions LEFT JOIN venue_lookup USING (venue_name)
WHERE settled AND venue_name IS NOT NULL AND zone_ok IS NOT TRUE
GROUP BY ALL
