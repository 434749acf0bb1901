-- The volume listing with the IRIs of each row and its schema.
SELECT *,
    form_encode(volume_catalog) || '/' || form_encode(volume_schema) AS schema_path,
    '{ns}schema/' || schema_path AS schema_iri,
    '{ns}volume/' || schema_path || '/' || form_encode(volume_name) AS volume_iri
FROM info_volumes
