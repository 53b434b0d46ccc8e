-- uses: game_facts
SELECT season,
       CASE grouping(state, city, venue_id)
           WHEN 0 THEN 'venue' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS grain,
       state, city, venue_id, count(*) AS game_count, sum(crowd)::BIGINT AS total_attendance,
       sum(seats)::BIGINT AS total_seats, sum(crowd) / sum(seats) AS attendance_ratio
FROM game_facts JOIN venues USING (venue_id)
WHERE season IS NOT NULL AND fill IS NOT NULL
GROUP BY season, ROLLUP (state, city, venue_id)
