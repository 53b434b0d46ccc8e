-- uses: merge_game_corrections
SELECT venue_id, count(*) AS game_count, avg(attendance) / nullif(capacity, 0) AS attendance_ratio,
       min(attendance) FILTER (attendance > 0) AS min_attendance,
       max(attendance) FILTER (attendance > 0) AS max_attendance
FROM merge_game_corrections JOIN venues USING (venue_id) GROUP BY venue_id, capacity
