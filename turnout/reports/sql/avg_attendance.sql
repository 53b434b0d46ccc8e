SELECT venue_id, avg(attendance) AS avg_attendance FROM games GROUP BY venue_id
