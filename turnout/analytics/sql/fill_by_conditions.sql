-- uses: game_facts
WITH traits AS (
    SELECT crowd, seats,
           CASE indoor WHEN true THEN 'indoor' WHEN false THEN 'outdoor' ELSE 'unknown' END AS r,
           CASE grass WHEN true THEN 'grass' WHEN false THEN 'turf' ELSE 'unknown' END AS g,
           CASE neutral_site WHEN true THEN 'neutral' WHEN false THEN 'home'
                ELSE 'unknown' END AS n,
           try_cast(regexp_extract(game_dt_local[12:13], '\d\d') AS INT) AS local_hour,
           CASE WHEN local_hour <= 16 THEN 'day' WHEN local_hour <= 23 THEN 'night'
                ELSE 'unknown' END AS t
    FROM game_facts JOIN venues USING (venue_id) WHERE fill IS NOT NULL
)
SELECT coalesce(r, 'all') AS roof, coalesce(g, 'all') AS surface, coalesce(n, 'all') AS site,
       coalesce(t, 'all') AS time_of_day, count(*) AS game_count,
       sum(crowd)::BIGINT AS total_attendance, sum(crowd) / sum(seats) AS attendance_ratio
FROM traits GROUP BY CUBE (r, g, n, t) HAVING count(*) > 0
