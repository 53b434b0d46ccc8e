-- uses: game_sides
SELECT recent_wins, count(*) AS game_count, avg(fill) AS avg_attendance_ratio
FROM (
    SELECT *, (count(*) FILTER (scored > conceded) OVER w)::INT AS recent_wins
    FROM game_sides
    WINDOW w AS (PARTITION BY team_id, season ORDER BY game_dt, game_id
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 10
)
WHERE at_home AND fill IS NOT NULL GROUP BY recent_wins
