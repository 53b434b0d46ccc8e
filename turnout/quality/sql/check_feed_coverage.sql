-- uses: scan_team_details, schedule_documents
WITH counted AS (
    SELECT abbr, times_listed,
           (SELECT count(*) FROM detail_documents d WHERE d.abbr = t.abbr) AS detail_docs,
           (SELECT count(*) FROM schedule_documents d WHERE d.abbr = t.abbr) AS schedule_docs,
           (SELECT count(*) FROM team_details d WHERE d.abbr = t.abbr)
               + (SELECT count(*) FROM team_schedules d WHERE d.abbr = t.abbr) AS responses,
           (SELECT max(fetched_at) FROM schedule_documents d WHERE d.abbr = t.abbr) AS newest
    FROM (SELECT abbr, count(*) AS times_listed FROM scan_team_details GROUP BY abbr) t
    WHERE abbr IS NOT NULL
)
SELECT abbr, times_listed, detail_docs, schedule_docs,
       responses - detail_docs - schedule_docs AS unreadable_docs, newest AS newest_schedule_at,
       CASE WHEN detail_docs = 0 THEN 'no_details' WHEN schedule_docs = 0 THEN 'no_schedule'
            ELSE 'ok' END AS status
FROM counted
