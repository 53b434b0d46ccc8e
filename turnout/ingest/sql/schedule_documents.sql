SELECT doc_id, abbr, fetched_at, events::JSON[] AS events,
       row_number() OVER (PARTITION BY abbr ORDER BY fetched_at DESC, doc_id DESC) = 1 AS newest
FROM (SELECT *, try_cast(body AS JSON) -> 'events' AS events FROM team_schedules)
WHERE json_type(events) = 'ARRAY'
