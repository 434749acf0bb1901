-- The rows of the fourteen default mappings, each with its mapping's name.
-- uses: map_metastores, map_catalogs, map_schemata, map_tables, map_volumes, map_workspaces, map_users
-- uses: map_warehouses, map_clusters, map_flows, map_query_history
-- uses: map_notebook_lineage, map_query_lineage, map_flow_lineage
SELECT 'map_metastores' AS mapping, * FROM map_metastores
UNION ALL SELECT 'map_catalogs', * FROM map_catalogs
UNION ALL SELECT 'map_schemata', * FROM map_schemata
UNION ALL SELECT 'map_tables', * FROM map_tables
UNION ALL SELECT 'map_volumes', * FROM map_volumes
UNION ALL SELECT 'map_workspaces', * FROM map_workspaces
UNION ALL SELECT 'map_users', * FROM map_users
UNION ALL SELECT 'map_warehouses', * FROM map_warehouses
UNION ALL SELECT 'map_clusters', * FROM map_clusters
UNION ALL SELECT 'map_flows', * FROM map_flows
UNION ALL SELECT 'map_query_history', * FROM map_query_history
UNION ALL SELECT 'map_notebook_lineage', * FROM map_notebook_lineage
UNION ALL SELECT 'map_query_lineage', * FROM map_query_lineage
UNION ALL SELECT 'map_flow_lineage', * FROM map_flow_lineage
