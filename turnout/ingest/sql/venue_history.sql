-- uses: extract_venues
WITH observations AS (
    SELECT DISTINCT ON (venue_id, fetched_at) venue_id, fetched_at, venue_name, capacity
    FROM extract_venues JOIN detail_documents USING (doc_id)
    WHERE venue_id IS NOT NULL ORDER BY doc_id DESC
), changes AS (
    SELECT * FROM observations
    WINDOW w AS (PARTITION BY venue_id ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1
         OR venue_name IS DISTINCT FROM lag(venue_name) OVER w
         OR capacity IS DISTINCT FROM lag(capacity) OVER w
)
SELECT venue_id, (row_number() OVER w)::INT AS version_no, venue_name, capacity,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY venue_id ORDER BY fetched_at)
