-- uses: game_facts
WITH hinted AS (
    SELECT *, (SELECT first(local_date ORDER BY abs(local_date - p.game_date_local), local_date)
               FROM (SELECT DISTINCT team_abbr, local_date FROM game_facts) g
               WHERE g.team_abbr = p.team_abbr AND local_date - p.game_date_local IS NOT NULL
              ) AS nearest_game_date
    FROM promotions p
)
SELECT id, team_abbr, game_date_local,
       CASE WHEN (nearest_game_date = game_date_local) IS NOT TRUE THEN 'no_game'
            WHEN venue_id NOT IN (SELECT venue_id FROM venues) THEN 'no_venue' END AS problem,
       nearest_game_date
FROM hinted WHERE problem IS NOT NULL
