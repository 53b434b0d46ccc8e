-- uses: sound_home_games
WITH runs AS (
    SELECT date_trunc('month', timezone('UTC', fetched_at))::DATE AS run_month,
           first(doc_id ORDER BY fetched_at DESC, doc_id DESC) AS doc_id
    FROM schedule_documents GROUP BY abbr, run_month
), firsts AS (
    SELECT DISTINCT ON (game_id) * FROM sound_home_games JOIN runs USING (doc_id)
    ORDER BY run_month, doc_id, event_pos
)
SELECT game_id, row_number() OVER (ORDER BY run_month, doc_id, event_pos) AS id, run_month, game_dt,
       venue_id, team_id, attendance, score, opponent_score
FROM firsts
