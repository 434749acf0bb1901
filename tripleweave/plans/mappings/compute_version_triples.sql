-- The triples of every warehouse and cluster version, with the version's rank from the latest.
SELECT *
FROM (
    SELECT 'warehouse' AS kind, age, '{ns}warehouse/' || workspace_id || '/' || warehouse_id AS s,
        unnest(['{type}', '{ns}warehouseId', '{ns}warehouseName', '{ns}warehouseInWorkspace']) AS p,
        unnest(['{ns}Warehouse', warehouse_id, warehouse_name, '{ns}workspace/' || workspace_id]) AS o,
        unnest([true, false, false, true]) AS o_is_iri
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY workspace_id, warehouse_id
            ORDER BY change_time DESC NULLS LAST, warehouse_name DESC NULLS LAST
        ) AS age
        FROM warehouse_changes
    )
    UNION ALL
    SELECT 'cluster', age, '{ns}cluster/' || workspace_id || '/' || cluster_id,
        unnest([
            '{type}', '{ns}clusterId', '{ns}clusterName', '{ns}dbrVersion', '{ns}clusterOwnerEmail',
            '{ns}clusterInWorkspace'
        ]),
        unnest(['{ns}Cluster', cluster_id, cluster_name, dbr_version, owned_by, '{ns}workspace/' || workspace_id]),
        unnest([true, false, false, false, false, true])
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY workspace_id, cluster_id
            ORDER BY change_time DESC NULLS LAST, cluster_name DESC NULLS LAST, dbr_version DESC NULLS LAST,
                owned_by DESC NULLS LAST
        ) AS age
        FROM cluster_changes
    )
)
WHERE o IS NOT NULL
