-- uses: schedule_documents
WITH listed AS (
    SELECT doc_id, abbr, fetched_at, newest, unnest(events) AS event,
           (generate_subscripts(events, 1) - 1)::INT AS event_pos
    FROM schedule_documents
), split AS (
    SELECT *, regexp_extract(
        event ->> 'date',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d)?(Z|[+-]\d\d:[0-5]\d)$',
        ['minutes', 'seconds', 'zone']
    ) AS part
    FROM listed
)
SELECT doc_id, event_pos, abbr, fetched_at, newest,
       try_cast(regexp_extract(event ->> 'id', '^-?\d+$') AS BIGINT) AS game_id,
       try_cast(part.minutes || coalesce(nullif(part.seconds, ''), ':00') || part.zone
                AS TIMESTAMPTZ) AS game_dt,
       event ->> 'shortName' AS short_name,
       (event ->> 'competitions')::JSON::JSON[] AS competitions,
       coalesce(game_dt + INTERVAL 5 HOUR <= fetched_at, false) AS settled
FROM split
