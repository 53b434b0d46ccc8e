-- uses: game_sides
SELECT team_id, season,
       count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored < conceded) AS losses,
       count(*) FILTER (scored = conceded) AS ties,
       sum(scored)::BIGINT AS runs_for, sum(conceded)::BIGINT AS runs_against,
       wins / nullif(wins + losses, 0) AS win_ratio,
       avg(crowd) FILTER (at_home) AS avg_home_attendance,
       avg(crowd) FILTER (NOT at_home) AS avg_road_attendance
FROM game_sides GROUP BY team_id, season
