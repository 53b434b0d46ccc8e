-- uses: check_lookups
-- levenshtein counts bytes, so each pair's characters are first renamed to one-byte ones.
WITH spellings AS (
    SELECT venue_name, venue_id, trim(regexp_replace(
        translate(venue_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ' +', ' ', 'g'), ' ') AS text
    FROM (
        SELECT venue_name, venue_id FROM venue_lookup
        UNION ALL SELECT venue_name, NULL FROM check_lookups WHERE problem = 'unknown_venue'
    )
), pairs AS (
    SELECT u.venue_name, k.venue_name AS suggested_name, k.venue_id, u.text AS one, k.text AS other,
           array_to_string(list_distinct(string_split(u.text || k.text, '')), '') AS alphabet,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes (code)) AS bytes
    FROM spellings u JOIN spellings k ON abs(length(u.text) - length(k.text)) <= 2
    WHERE u.venue_id IS NULL AND k.venue_id IS NOT NULL
), closest AS (
    SELECT DISTINCT ON (venue_name) venue_name, suggested_name, venue_id,
           levenshtein(translate(one, alphabet, bytes), translate(other, alphabet, bytes))::INT
               AS distance
    FROM pairs WHERE distance <= 2 ORDER BY distance, suggested_name
)
SELECT * FROM (SELECT venue_name FROM spellings WHERE venue_id IS NULL)
LEFT JOIN closest USING (venue_name)
