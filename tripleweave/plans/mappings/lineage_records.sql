-- The lineage log with the IRIs of each record's tables and actors.
SELECT *,
    '{ns}table/' || form_encode(source_table_catalog) || '/' || form_encode(source_table_schema)
        || '/' || form_encode(source_table_name) AS source_iri,
    '{ns}table/' || form_encode(target_table_catalog) || '/' || form_encode(target_table_schema)
        || '/' || form_encode(target_table_name) AS target_iri,
    '{ns}notebook/' || workspace_id || '/' || entity_metadata.notebook_id AS notebook_iri,
    '{ns}pipeline/' || workspace_id || '/' || entity_metadata.dlt_pipeline_info.dlt_pipeline_id AS flow_iri,
    CASE
        WHEN entity_metadata.sql_query_id IS NOT NULL THEN '{ns}query/' || workspace_id || '/' || statement_id
    END AS query_iri
FROM table_lineage
