-- uses: detail_documents
SELECT doc_id,
       try_cast(regexp_extract(team ->> 'id', '^-?\d+$') AS BIGINT) AS team_id,
       team ->> 'name' AS team_name,
       team ->> 'abbreviation' AS abbr,
       team ->> 'displayName' AS full_name,
       team ->> 'location' AS location,
       try_cast(regexp_extract(team ->> '$.franchise.venue.id', '^-?\d+$') AS BIGINT) AS venue_id
FROM detail_documents
