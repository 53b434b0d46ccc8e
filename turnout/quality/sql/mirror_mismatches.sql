-- uses: schedule_competitions
WITH copies AS (
    SELECT DISTINCT ON (game_id, at_home) *, coalesce(home_away = 'home', false) AS at_home
    FROM schedule_competitions
    WHERE newest AND settled AND paired AND comp_pos = 0 AND game_id IS NOT NULL
    ORDER BY doc_id, event_pos
)
SELECT game_id,
       CASE WHEN h.abbr IS NULL THEN 'no_home'
            WHEN a.abbr IS NULL THEN 'no_away'
            WHEN h.game_dt <> a.game_dt THEN 'time'
            WHEN h.attendance IS DISTINCT FROM a.attendance THEN 'attendance'
            WHEN h.own_value IS DISTINCT FROM a.other_value
              OR a.own_value IS DISTINCT FROM h.other_value THEN 'score' END AS problem,
       h.abbr AS home_abbr, a.abbr AS away_abbr,
       h.attendance AS home_attendance, a.attendance AS away_attendance
FROM (SELECT * FROM copies WHERE at_home) h
FULL JOIN (SELECT * FROM copies WHERE NOT at_home) a USING (game_id)
WHERE problem IS NOT NULL
