-- uses: triples_by_mapping, current_flows, lineage_records
WITH taken AS (
    SELECT 'map_metastores' AS mapping, count(*) AS input_rows, 0 AS lost_rows FROM metastores
    UNION ALL SELECT 'map_catalogs', count(*), 0 FROM info_catalogs
    UNION ALL SELECT 'map_schemata', count(*), 0 FROM info_schemata
    UNION ALL SELECT 'map_tables', count(*), 0 FROM info_tables
    UNION ALL SELECT 'map_volumes', count(*), 0 FROM info_volumes
    UNION ALL SELECT 'map_workspaces', count(*), 0 FROM workspaces
    UNION ALL SELECT 'map_users', count(*), 0 FROM user_directory
    UNION ALL SELECT 'map_warehouses', count(*), 0 FROM warehouse_changes
    UNION ALL SELECT 'map_clusters', count(*), 0 FROM cluster_changes
    UNION ALL SELECT 'map_flows', count(*), 0 FROM current_flows
    UNION ALL SELECT 'map_query_history', count(*), 0 FROM query_history
    UNION ALL
    SELECT 'map_notebook_lineage', count(*), count(*) - count(notebook_iri || coalesce(source_iri, target_iri))
    FROM lineage_records WHERE entity_metadata.notebook_id IS NOT NULL
    UNION ALL
    SELECT 'map_query_lineage', count(*), count(*) - count(query_iri || coalesce(source_iri, target_iri))
    FROM lineage_records WHERE entity_metadata.sql_query_id IS NOT NULL
    UNION ALL
    SELECT 'map_flow_lineage', count(*), count(*) - count(flow_iri || coalesce(source_iri, target_iri))
    FROM lineage_records WHERE entity_metadata.dlt_pipeline_info IS NOT NULL
)
SELECT mapping, input_rows, lost_rows, count(s) AS triples,
    count(DISTINCT (s, p, o)) FILTER (s IS NOT NULL) AS distinct_triples, count(DISTINCT s) AS subjects
FROM taken LEFT JOIN triples_by_mapping USING (mapping)
GROUP BY ALL
