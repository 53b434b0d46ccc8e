-- uses: directory_documents
SELECT doc_id, (generate_subscripts(entries, 1) - 1)::INT AS team_pos, league_id, fetched_at,
       unnest(entries) ->> '$.team.abbreviation' AS abbr
FROM (SELECT *, (sports -> '$[0].leagues[0].teams')::JSON[] AS entries FROM directory_documents)
