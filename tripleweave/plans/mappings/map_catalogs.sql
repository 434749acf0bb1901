-- uses: listed_catalogs
SELECT *
FROM (
    SELECT catalog_iri AS s,
        unnest(['{type}', '{ns}catalogName', '{ns}catalogOwnerEmail']) AS p,
        unnest(['{ns}Catalog', catalog_name, catalog_owner]) AS o,
        unnest([true, false, false]) AS o_is_iri
    FROM listed_catalogs
)
WHERE o IS NOT NULL
