-- uses: schedule_events
WITH pairs AS (
    SELECT doc_id, lag(doc_id) OVER (PARTITION BY abbr ORDER BY fetched_at, doc_id) AS previous
    FROM schedule_documents QUALIFY previous IS NOT NULL
), entries AS (
    SELECT DISTINCT ON (doc_id, game_id) doc_id, game_id, abbr, settled,
           (competitions[1] ->> 'attendance')::BIGINT AS attendance
    FROM schedule_events WHERE game_id IS NOT NULL ORDER BY event_pos
), earlier AS (
    SELECT p.doc_id, e.* EXCLUDE (doc_id) FROM pairs p JOIN entries e ON e.doc_id = p.previous
), later AS (
    SELECT * FROM entries SEMI JOIN pairs USING (doc_id)
)
SELECT doc_id, game_id, abbr,
       CASE WHEN earlier.settled IS NULL THEN 'added'
            WHEN later.settled IS NULL THEN 'removed'
            WHEN later.settled AND NOT earlier.settled THEN 'settled'
            WHEN later.settled AND earlier.attendance IS DISTINCT FROM later.attendance
                THEN 'revised' END AS change_type,
       earlier.attendance AS old_attendance, later.attendance AS new_attendance
FROM earlier FULL JOIN later USING (doc_id, game_id, abbr)
WHERE change_type IS NOT NULL
