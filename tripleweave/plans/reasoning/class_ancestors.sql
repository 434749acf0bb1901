-- The strict ancestors of the classes that nodes of the default graph can have.
SELECT '{ns}' || class AS o, '{ns}' || unnest(ancestors) AS ancestor
FROM (
    SELECT unnest(classes) AS class, ancestors
    FROM (VALUES
        (['Table'], ['Tabular', 'Securable', 'Resource']),
        (['Tabular', 'Catalog', 'Metastore', 'Schema', 'Volume'], ['Securable', 'Resource']),
        (['Cluster', 'Warehouse'], ['Compute', 'Resource']),
        (['Compute', 'Notebook', 'Pipeline', 'Query', 'User', 'Workspace'], ['Resource'])
    ) AS lines(classes, ancestors)
)
