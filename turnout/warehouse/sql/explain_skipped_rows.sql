-- uses: first_game_rows
WITH kept AS (
    SELECT NULL AS row_no, 'stored' AS reason, game_id, to_json(g) AS game
    FROM (SELECT * EXCLUDE (id) FROM games) g
    UNION ALL
    SELECT row_no, 'repeat', game_id, to_json(f)
    FROM first_game_rows f ANTI JOIN games USING (game_id)
), offered AS (
    SELECT row_no, game_id, to_json(r) AS game FROM loadable_game_rows r
)
SELECT o.row_no, game_id, reason,
       coalesce(list_aggregate(list_filter(
           json_keys(o.game)[3:], lambda name: (o.game ->> name) IS DISTINCT FROM (k.game ->> name)
       ), 'string_agg', ','), '') AS changed_columns
FROM offered o JOIN kept k USING (game_id) WHERE o.row_no IS DISTINCT FROM k.row_no
UNION ALL
SELECT row_no, game_id, 'null_key', NULL
FROM incoming_games ANTI JOIN loadable_game_rows USING (row_no)
