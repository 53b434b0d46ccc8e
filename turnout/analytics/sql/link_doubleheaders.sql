-- uses: game_facts
WITH starts AS (
    SELECT DISTINCT ON (venue_id, team_id, opponent_team_id, local_date, game_dt) *
    FROM game_facts WHERE NOT canceled AND game_dt IS NOT NULL ORDER BY game_id
), twice AS (
    SELECT * FROM starts
    QUALIFY count(*) OVER (PARTITION BY venue_id, team_id, opponent_team_id, local_date) = 2
)
SELECT a.game_id AS first_game_id, b.game_id AS second_game_id, venue_id, team_id, opponent_team_id,
       local_date AS game_date_local,
       a.attendance AS first_attendance, b.attendance AS second_attendance,
       coalesce(a.attendance = 0 AND b.attendance > 0, false) AS single_ticket
FROM twice a JOIN twice b USING (venue_id, team_id, opponent_team_id, local_date)
WHERE a.game_dt < b.game_dt
