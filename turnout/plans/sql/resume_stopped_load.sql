-- uses: added_records
SELECT table_name,
       count(id) FILTER (NOT added) AS rows_before,
       count(id) FILTER (NOT added OR table_name IN ('teams', 'venues')) AS rows_at_stop,
       count(id) AS rows_after,
       max(id) AS max_id
FROM unnest(['teams', 'venues', 'games', 'promotions', 'game_revenue']) AS names (table_name)
LEFT JOIN (
    SELECT table_name, id, false AS added FROM stored_keys
    UNION ALL
    SELECT table_name, id, true FROM added_records
) USING (table_name)
GROUP BY table_name
