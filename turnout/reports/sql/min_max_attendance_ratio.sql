-- uses: min_max_attendance
SELECT DISTINCT venue_id, v.name AS venue_name, t.abbr, v.capacity, min_attendance, max_attendance,
       min_attendance / nullif(v.capacity, 0) AS min_attendance_ratio,
       max_attendance / nullif(v.capacity, 0) AS max_attendance_ratio
FROM min_max_attendance JOIN venues v USING (venue_id) JOIN teams t USING (venue_id)
