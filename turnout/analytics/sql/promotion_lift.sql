-- uses: game_facts, promotion_labels
WITH baselines AS (
    SELECT team_id, venue_id, game_dt_dow, season, avg(crowd) AS baseline
    FROM game_facts ANTI JOIN promotion_labels USING (team_abbr, local_date)
    WHERE crowd IS NOT NULL GROUP BY ALL
)
SELECT label, count(*) AS game_count, count(DISTINCT team_id) AS team_count,
       sum(crowd)::BIGINT AS total_attendance, sum(baseline) AS expected_attendance,
       sum(crowd) / sum(baseline) AS lift
FROM game_facts
JOIN promotion_labels USING (team_abbr, local_date)
JOIN baselines USING (team_id, venue_id, game_dt_dow, season)
WHERE crowd IS NOT NULL AND label IS NOT NULL GROUP BY label
