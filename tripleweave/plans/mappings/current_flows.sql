-- The latest version of each flow.
SELECT *, '{ns}pipeline/' || workspace_id || '/' || pipeline_id AS flow_iri
FROM flow_changes
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, pipeline_id
    ORDER BY change_time DESC NULLS LAST, name DESC NULLS LAST, created_by DESC NULLS LAST, run_as DESC NULLS LAST
) = 1
