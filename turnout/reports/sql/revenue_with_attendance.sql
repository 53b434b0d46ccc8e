-- uses: join_revenue
SELECT id, game_id, revenue, attendance, revenue / nullif(attendance, 0) AS avg_revenue_per_seat
FROM join_revenue
