-- uses: listed_schemata
SELECT *
FROM (
    SELECT schema_iri AS s,
        unnest(['{type}', '{ns}schemaName', '{ns}schemaOwnerEmail', '{ns}inCatalog']) AS p,
        unnest(['{ns}Schema', schema_name, schema_owner, catalog_iri]) AS o,
        unnest([true, false, false, true]) AS o_is_iri
    FROM listed_schemata
)
WHERE o IS NOT NULL
