-- uses: listed_catalogs
SELECT catalog_iri AS s, '{ns}inMetastore' AS p, '{ns}metastore/' || metastore_id AS o, true AS o_is_iri
FROM listed_catalogs
WHERE metastore_id IS NOT NULL
