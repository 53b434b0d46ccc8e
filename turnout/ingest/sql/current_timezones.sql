SELECT DISTINCT ON (venue_id) * FROM venue_timezones
WHERE venue_id IS NOT NULL ORDER BY line_no DESC
