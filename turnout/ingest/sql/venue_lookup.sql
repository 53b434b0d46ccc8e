-- uses: build_dimensions, current_timezones, zone_names
SELECT venue_name, venue_id, ids_seen, timezone,
       coalesce(timezone IN (SELECT name FROM zone_names), false) AS zone_ok
FROM (
    SELECT venue_name, last(venue_id ORDER BY seq) AS venue_id, count(DISTINCT venue_id) AS ids_seen
    FROM build_dimensions WHERE venue_name IS NOT NULL AND venue_id IS NOT NULL GROUP BY venue_name
) LEFT JOIN current_timezones USING (venue_id)
