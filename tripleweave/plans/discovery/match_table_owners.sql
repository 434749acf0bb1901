-- uses: listed_tables
SELECT DISTINCT table_iri, schema_iri, email, '{ns}user/' || id AS user_iri
FROM listed_tables
JOIN (SELECT id, unnest(emails).value AS email FROM user_directory) ON email = table_owner
