SELECT venue_id, count(*) AS game_count,
       avg(attendance) FILTER (day = 1) AS monday,
       avg(attendance) FILTER (day = 2) AS tuesday,
       avg(attendance) FILTER (day = 3) AS wednesday,
       avg(attendance) FILTER (day = 4) AS thursday,
       avg(attendance) FILTER (day = 5) AS friday,
       avg(attendance) FILTER (day = 6) AS saturday,
       avg(attendance) FILTER (day = 7) AS sunday,
       avg(attendance) FILTER (day >= 6) / avg(attendance) FILTER (day <= 5) AS weekend_ratio
FROM (
    SELECT *, list_position(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], game_dt_dow
    ) AS day
    FROM games
)
WHERE attendance > 0 AND day > 0 GROUP BY venue_id
