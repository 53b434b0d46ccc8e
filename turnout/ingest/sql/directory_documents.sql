SELECT * FROM (
    SELECT doc_id, league_id, fetched_at, try_cast(body AS JSON) -> 'sports' AS sports
    FROM team_directory
) WHERE json_type(sports) = 'ARRAY'
