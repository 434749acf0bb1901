-- uses: lineage_records
SELECT source_iri, target_iri, count(DISTINCT record_id) AS records, max(event_time) AS last_seen,
    bool_or(source_table_catalog <> target_table_catalog) AS crosses_catalog
FROM lineage_records
WHERE source_iri IS NOT NULL AND target_iri IS NOT NULL
GROUP BY ALL
