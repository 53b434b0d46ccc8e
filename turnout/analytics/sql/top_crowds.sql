-- uses: game_facts
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY venue_id, season ORDER BY attendance DESC, game_dt, game_id
    )::INT AS place
    FROM game_facts WHERE season IS NOT NULL AND crowd IS NOT NULL QUALIFY place <= 3
)
SELECT venue_id, season, place, game_id, attendance, opponent_team_abbr,
       (SELECT string_agg(DISTINCT event, '; ' ORDER BY event) FROM promotions p
        WHERE p.team_abbr = g.team_abbr AND p.game_date_local = g.local_date) AS promotion_titles
FROM placed g
