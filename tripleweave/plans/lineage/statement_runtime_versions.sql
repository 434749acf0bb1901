-- uses: executed_statements
SELECT run.workspace_id, statement_id, query_iri, compute_iri AS cluster_iri, dbr_version, change_time AS version_time
FROM executed_statements AS run
LEFT JOIN cluster_changes AS logged
    ON logged.workspace_id = run.workspace_id AND logged.cluster_id = compute.cluster_id AND change_time <= start_time
WHERE compute.cluster_id IS NOT NULL AND compute.warehouse_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY run.workspace_id, statement_id
    ORDER BY change_time DESC, cluster_name DESC NULLS LAST, dbr_version DESC NULLS LAST
) = 1
