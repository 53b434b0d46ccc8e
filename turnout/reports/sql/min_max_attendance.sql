SELECT venue_id, min(attendance) AS min_attendance, max(attendance) AS max_attendance
FROM games WHERE attendance > 0 GROUP BY venue_id
