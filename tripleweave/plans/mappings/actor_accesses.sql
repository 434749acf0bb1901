-- One row per lineage record and actor that it names.
-- uses: lineage_records
SELECT *
FROM (
    SELECT unnest([notebook_iri, query_iri, flow_iri]) AS actor, unnest(['notebook', 'query', 'pipeline']) AS kind,
        source_iri, target_iri, workspace_id, record_id, event_time
    FROM lineage_records
)
WHERE actor IS NOT NULL
