-- uses: sound_home_games, scan_schedules, load_promotions, load_revenue
WITH firsts AS (
    SELECT DISTINCT ON (game_id) *
    FROM sound_home_games
    SEMI JOIN scan_schedules USING (doc_id)
    ANTI JOIN games USING (game_id)
    JOIN (SELECT abbr AS team_abbr, min(seq) AS seq FROM build_dimensions GROUP BY abbr)
        USING (team_abbr)
    ORDER BY seq, event_pos
), all_venues AS (
    SELECT DISTINCT ON (venue_id) venue_id, venue_name, capacity FROM (
        SELECT 0 AS seq, venue_id, name AS venue_name, capacity FROM venues
        UNION ALL SELECT seq, venue_id, venue_name, capacity FROM build_dimensions
    ) ORDER BY seq
), all_teams AS (
    SELECT DISTINCT ON (team_id) team_id, team_name FROM (
        SELECT 0 AS seq, team_id, name AS team_name FROM teams
        UNION ALL SELECT seq, team_id, team_name FROM build_dimensions
    ) ORDER BY seq
)
SELECT (SELECT coalesce(max(id), 0) FROM games) + row_number() OVER (ORDER BY seq, event_pos) AS id,
       game_id, game_dt_local, attendance, venue_id, team_id, venue_name, capacity, team_name,
       revenue,
       (SELECT count(*) FROM load_promotions p
        WHERE p.team_abbr = g.team_abbr AND p.game_date_local::TEXT = left(g.game_dt_local, 10)
       ) AS promotion_count
FROM firsts g
LEFT JOIN all_venues USING (venue_id)
LEFT JOIN all_teams USING (team_id)
LEFT JOIN load_revenue USING (game_id)
