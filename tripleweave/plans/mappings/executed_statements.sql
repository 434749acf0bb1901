-- The query history with the IRIs of each statement, its user and its compute.
SELECT *,
    '{ns}query/' || workspace_id || '/' || statement_id AS query_iri,
    '{ns}user/' || executed_by_user_id AS user_iri,
    CASE
        WHEN compute.warehouse_id IS NOT NULL THEN '{ns}warehouse/' || workspace_id || '/' || compute.warehouse_id
        ELSE '{ns}cluster/' || workspace_id || '/' || compute.cluster_id
    END AS compute_iri
FROM query_history
