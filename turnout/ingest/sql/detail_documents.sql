SELECT * FROM (
    SELECT doc_id, abbr, fetched_at, try_cast(body AS JSON) -> 'team' AS team FROM team_details
) WHERE json_type(team) = 'OBJECT'
