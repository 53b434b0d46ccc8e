-- uses: schedule_documents, build_dimensions
SELECT abbr, doc_id, fetched_at, len(events)::INT AS event_count
FROM schedule_documents WHERE newest AND abbr IN (SELECT abbr FROM build_dimensions)
