-- uses: lineage_records, table_dependencies
WITH writes AS (SELECT target_iri AS table_iri, max(event_time) AS written FROM lineage_records GROUP BY ALL)
SELECT own.table_iri, own.written AS last_write, count(*) AS newer_sources, max(feeding.written) AS newest_source_write
FROM table_dependencies
JOIN writes AS own ON own.table_iri = target_iri
JOIN writes AS feeding ON feeding.table_iri = source_iri
WHERE feeding.written > own.written
GROUP BY ALL
