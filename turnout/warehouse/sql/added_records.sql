-- uses: sound_records, stored_keys
WITH keyed AS (
    SELECT *, CASE table_name
        WHEN 'teams' THEN [cell['team_id']::BIGINT::TEXT]
        WHEN 'venues' THEN [cell['venue_id']::BIGINT::TEXT]
        WHEN 'promotions' THEN [cell['team_abbr'], cell['game_date_local'], cell['event']]
        ELSE [cell['game_id']::BIGINT::TEXT] END AS row_key
    FROM sound_records
), firsts AS (
    SELECT DISTINCT ON (table_name, row_key) *
    FROM keyed ANTI JOIN stored_keys USING (table_name, row_key) ORDER BY file_id, record_no
)
SELECT *, coalesce((SELECT max(id) FROM stored_keys s WHERE s.table_name = firsts.table_name), 0)
          + row_number() OVER (PARTITION BY table_name ORDER BY file_id, record_no) AS id
FROM firsts
