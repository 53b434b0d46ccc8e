-- uses: game_facts
SELECT team_id, season, count(*) AS game_count, count(revenue) AS reported_games,
       sum(revenue)::BIGINT AS total_revenue,
       sum(revenue) FILTER (crowd IS NOT NULL) / sum(crowd) FILTER (revenue IS NOT NULL)
           AS revenue_per_attendee
FROM game_facts LEFT JOIN game_revenue USING (game_id)
WHERE season IS NOT NULL GROUP BY team_id, season
