-- The ancestors, domain and range of each predicate in the graph, told from its name.
-- uses: distinct_triples
SELECT p,
    CASE
        WHEN p LIKE '%ReadTable' THEN ['readTable', 'tableLineageAction', 'lineageAction']
        WHEN p LIKE '%WriteTable' THEN ['writeTable', 'tableLineageAction', 'lineageAction']
        WHEN p LIKE '%InWorkspace' THEN ['inWorkspace']
        WHEN p LIKE '%InSchema' THEN ['inSchema']
        WHEN p LIKE '%Name' THEN ['name']
        WHEN p LIKE '%Email' THEN ['email']
        WHEN p LIKE '%Id' THEN ['id']
    END AS ancestors,
    CASE first_word
        WHEN 'in' THEN 'Schema' WHEN 'dbr' THEN 'Cluster' WHEN 'statement' THEN 'Query' WHEN 'executed' THEN 'Query'
        ELSE upper(first_word[1]) || first_word[2:]
    END AS domain_class,
    CASE
        WHEN p LIKE '%ReadTable' THEN 'Tabular'
        WHEN p LIKE '%WriteTable' THEN 'Table'
        WHEN p LIKE '%InWorkspace' THEN 'Workspace'
        WHEN p LIKE '%InSchema' THEN 'Schema'
        WHEN p = '{ns}executedBy' THEN 'User'
        WHEN p = '{ns}inCatalog' THEN 'Catalog'
        WHEN p = '{ns}metastoreRegion' THEN 'Region'
        WHEN p = '{ns}queryCompute' THEN 'Compute'
    END AS range_class
FROM (SELECT DISTINCT p, regexp_extract(p, '/([a-z]+)\w*$', 1) AS first_word FROM distinct_triples WHERE p <> '{type}')
