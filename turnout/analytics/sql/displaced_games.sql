-- uses: game_facts
SELECT g.team_id,
       CASE WHEN NOT EXISTS (FROM venues v WHERE v.venue_id = g.venue_id) THEN 'unknown'
            WHEN NOT EXISTS (FROM teams r WHERE r.venue_id = g.venue_id) THEN 'neutral'
            WHEN EXISTS (FROM teams r WHERE r.venue_id = g.venue_id
                         AND r.team_id = g.opponent_team_id) THEN 'opponent'
            ELSE 'other_team' END AS site_kind,
       count(*) AS game_count, count(DISTINCT g.venue_id) AS venue_count,
       count(*) FILTER (neutral_site) AS flagged_neutral,
       coalesce(sum(crowd), 0)::BIGINT AS total_attendance
FROM game_facts g JOIN teams t ON t.team_id = g.team_id AND t.venue_id <> g.venue_id
GROUP BY ALL
