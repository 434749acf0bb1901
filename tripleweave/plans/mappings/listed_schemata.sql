-- The schema listing with the IRIs of each row and its catalog.
SELECT *,
    '{ns}catalog/' || form_encode(catalog_name) AS catalog_iri,
    '{ns}schema/' || form_encode(catalog_name) || '/' || form_encode(schema_name) AS schema_iri
FROM info_schemata
