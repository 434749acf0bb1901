-- uses: build_graph, map_columns, map_catalog_metastore, map_regions, map_functions, map_lineage_time
SELECT * FROM build_graph
UNION ALL SELECT * FROM map_columns
UNION ALL SELECT * FROM map_catalog_metastore
UNION ALL SELECT * FROM map_regions
UNION ALL SELECT * FROM map_functions
UNION ALL SELECT * FROM map_lineage_time
