-- uses: game_facts
WITH calendar AS (
    SELECT unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
               AS local_date
    FROM game_facts
)
SELECT local_date AS game_date_local, count(game_id) AS game_count,
       count(*) FILTER (canceled) AS canceled_games, count(crowd) AS attended_games,
       count(DISTINCT venue_id) AS venue_count, coalesce(sum(crowd), 0)::BIGINT AS total_attendance,
       avg(crowd) AS avg_attendance,
       (sum(total_attendance) OVER (PARTITION BY year(local_date) ORDER BY local_date))::BIGINT
           AS season_to_date
FROM calendar LEFT JOIN game_facts USING (local_date) GROUP BY local_date
