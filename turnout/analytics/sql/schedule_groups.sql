WITH RECURSIVE links AS (
    SELECT team_id AS one, opponent_team_id AS other FROM games WHERE opponent_team_id IS NOT NULL
    UNION SELECT opponent_team_id, team_id FROM games WHERE opponent_team_id IS NOT NULL
), reach (team_id, reached) AS (
    SELECT team_id, team_id
    FROM (SELECT team_id FROM teams UNION SELECT team_id FROM games UNION SELECT one FROM links)
    UNION
    SELECT team_id, other FROM reach JOIN links ON one = reached
)
SELECT team_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY team_id
