-- uses: avg_attendance
SELECT venue_id, t.team_id, v.name AS venue_name, t.name AS team_name, t.abbr,
       a.avg_attendance / nullif(v.capacity, 0) AS attendance_ratio
FROM avg_attendance a JOIN venues v USING (venue_id) JOIN teams t USING (venue_id)
