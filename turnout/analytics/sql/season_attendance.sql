-- uses: game_facts
WITH totals AS (
    SELECT team_id, season, full_name, count(*) AS attended_games,
           sum(crowd)::BIGINT AS total_attendance, avg(crowd) AS avg_attendance
    FROM game_facts LEFT JOIN teams USING (team_id)
    WHERE crowd IS NOT NULL AND season IS NOT NULL GROUP BY ALL
)
SELECT t.*, rank() OVER (PARTITION BY t.season ORDER BY t.total_attendance DESC) AS season_rank,
       t.avg_attendance / p.avg_attendance AS change_ratio
FROM totals t LEFT JOIN totals p ON p.team_id = t.team_id AND p.season = t.season - 1
