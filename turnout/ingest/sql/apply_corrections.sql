-- uses: extract_venues
SELECT * REPLACE (CASE WHEN venue_id = 1 THEN false ELSE indoor END AS indoor) FROM extract_venues
