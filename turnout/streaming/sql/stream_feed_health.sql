-- uses: schedule_documents
SELECT timezone('UTC', r.fetched_at)::DATE AS fetch_day, count(*) AS doc_count,
       count(*) FILTER (d.events IS NULL) AS unreadable_docs,
       count(*) FILTER (len(d.events) = 0) AS empty_docs,
       coalesce(sum(len(d.events)), 0)::BIGINT AS event_count, count(DISTINCT d.abbr) AS team_count
FROM team_schedules r LEFT JOIN schedule_documents d USING (doc_id) GROUP BY fetch_day
