-- uses: lineage_records, listed_tables
WITH RECURSIVE affected(table_iri, since) AS (
    SELECT table_iri, TIMESTAMP '2026-02-01 00:00:00' FROM listed_tables WHERE table_type = 'FOREIGN'
    UNION
    SELECT target_iri, event_time FROM affected JOIN lineage_records ON source_iri = table_iri AND event_time >= since
    WHERE target_iri IS NOT NULL
)
SELECT table_iri, min(since) AS affected_at FROM affected GROUP BY ALL
