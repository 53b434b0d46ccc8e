-- uses: scan_team_directory, detail_documents
SELECT e.league_id, e.team_pos, e.abbr, d.doc_id, d.fetched_at
FROM scan_team_directory e
LEFT JOIN (
    SELECT DISTINCT ON (abbr) * FROM detail_documents ORDER BY fetched_at DESC, doc_id DESC
) d USING (abbr)
WHERE e.doc_id IN (
    SELECT first(doc_id ORDER BY fetched_at DESC, doc_id DESC)
    FROM directory_documents GROUP BY league_id
)
