-- The catalog listing with each row's IRI.
SELECT *, '{ns}catalog/' || form_encode(catalog_name) AS catalog_iri
FROM info_catalogs
