-- uses: detail_documents
SELECT doc_id,
       try_cast(regexp_extract(venue ->> 'id', '^-?\d+$') AS BIGINT) AS venue_id,
       venue ->> 'fullName' AS venue_name,
       (venue ->> 'capacity')::BIGINT AS capacity,
       (venue ->> 'indoor')::BOOLEAN AS indoor,
       (venue ->> 'grass')::BOOLEAN AS grass,
       venue ->> '$.address.city' AS city,
       venue ->> '$.address.state' AS state,
       venue ->> '$.address.zipCode' AS zipcode
FROM (SELECT doc_id, team -> '$.franchise.venue' AS venue FROM detail_documents)
