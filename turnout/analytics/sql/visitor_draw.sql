-- uses: game_facts
WITH visits AS (
    SELECT *, (SELECT avg(crowd) FROM game_facts o
               WHERE (o.team_id, o.venue_id, o.season) = (g.team_id, g.venue_id, g.season)
                 AND o.opponent_team_id <> g.opponent_team_id) AS baseline
    FROM game_facts g WHERE crowd IS NOT NULL AND season IS NOT NULL
)
SELECT opponent_team_id, count(*) AS road_games, count(DISTINCT team_id) AS host_count,
       sum(crowd)::BIGINT AS total_attendance, sum(baseline) AS expected_attendance,
       sum(crowd) / sum(baseline) AS draw_ratio
FROM visits WHERE baseline IS NOT NULL GROUP BY opponent_team_id
