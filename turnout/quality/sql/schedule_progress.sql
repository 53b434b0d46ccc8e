-- uses: schedule_events
SELECT d.abbr, doc_id,
       count(event_pos) FILTER (e.settled) AS settled,
       count(event_pos) FILTER (NOT e.settled AND game_dt <= d.fetched_at) AS in_progress,
       count(event_pos) FILTER (game_dt > d.fetched_at) AS upcoming,
       count(event_pos) FILTER (game_dt IS NULL) AS undated,
       min(game_dt) FILTER (game_dt > d.fetched_at) AS next_game_dt
FROM schedule_documents d LEFT JOIN schedule_events e USING (doc_id)
WHERE d.newest GROUP BY d.abbr, doc_id
