-- The table listing with the IRIs of each row, its schema and its catalog.
SELECT *,
    form_encode(table_catalog) || '/' || form_encode(table_schema) AS schema_path,
    schema_path || '/' || form_encode(table_name) AS table_path,
    '{ns}catalog/' || form_encode(table_catalog) AS catalog_iri,
    '{ns}schema/' || schema_path AS schema_iri,
    '{ns}table/' || table_path AS table_iri
FROM info_tables
