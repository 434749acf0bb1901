-- uses: listed_tables, listed_schemata, listed_catalogs
SELECT table_iri, entry.grantee AS grantee, ['table', 'schema', 'catalog'][min(level)] AS granted_on
FROM (
    SELECT table_iri, unnest(grants) AS entry, 1 AS level FROM listed_tables
    UNION ALL
    SELECT table_iri, unnest(listed_schemata.grants), 2 FROM listed_tables JOIN listed_schemata USING (schema_iri)
    UNION ALL
    SELECT table_iri, unnest(listed_catalogs.grants), 3 FROM listed_tables JOIN listed_catalogs USING (catalog_iri)
)
WHERE entry.privilege IN ('SELECT', 'ALL PRIVILEGES') AND entry.grantee IS NOT NULL
GROUP BY ALL
