-- uses: lineage_records
SELECT table_iri, event_time::DATE AS activity_date,
    count(DISTINCT record_id) FILTER (is_read) AS read_records,
    count(DISTINCT record_id) FILTER (NOT is_read) AS write_records
FROM (
    SELECT unnest([source_iri, target_iri]) AS table_iri, unnest([true, false]) AS is_read, record_id, event_time
    FROM lineage_records
)
WHERE table_iri IS NOT NULL
GROUP BY ALL
