-- uses: game_facts
WITH running AS (
    SELECT game_id, team_id, season, row_number() OVER w AS game_no,
           coalesce(sum(crowd) OVER w, 0)::BIGINT AS cumulative_attendance
    FROM game_facts WHERE game_dt IS NOT NULL AND canceled IS NOT TRUE
    WINDOW w AS (PARTITION BY team_id, season ORDER BY game_dt, game_id)
)
SELECT r.*, p.cumulative_attendance AS prior_cumulative
FROM running r
LEFT JOIN running p ON p.team_id = r.team_id AND p.game_no = r.game_no AND p.season = r.season - 1
