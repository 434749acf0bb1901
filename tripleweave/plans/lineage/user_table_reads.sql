-- How often and when each user has read each table.
-- uses: lineage_records, executed_statements
SELECT user_iri, source_iri AS table_iri, count(DISTINCT (workspace_id, statement_id)) AS statements,
    min(event_time) AS first_read, max(event_time) AS last_read
FROM lineage_records JOIN executed_statements USING (workspace_id, statement_id)
WHERE user_iri IS NOT NULL AND source_iri IS NOT NULL
GROUP BY ALL
