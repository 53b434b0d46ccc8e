SELECT game_id, rule_name FROM (
    SELECT game_id,
           game_dt IS NULL AS no_time,
           score IS NULL OR opponent_score IS NULL AS no_score,
           CASE WHEN no_score THEN false
                WHEN score = 0 AND opponent_score = 0
                    THEN canceled IS NOT TRUE OR winner IS NOT NULL
                ELSE canceled IS NOT FALSE OR winner IS DISTINCT FROM (score > opponent_score)
           END AS outcome,
           coalesce(attendance, -1) < 0 AS bad_attendance,
           canceled AND attendance > 0 AS crowd_at_canceled,
           opponent_team_id = team_id AS plays_itself,
           abbr IS NOT NULL AND team_abbr IS DISTINCT FROM abbr AS wrong_abbr
    FROM games LEFT JOIN teams USING (team_id)
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (game_id))))
WHERE broken
