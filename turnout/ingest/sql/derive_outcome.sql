SELECT game_id, score, opponent_score, abs(score) + abs(opponent_score) = 0 AS canceled,
       CASE WHEN abs(score) + abs(opponent_score) > 0 THEN score > opponent_score END AS winner
FROM games
