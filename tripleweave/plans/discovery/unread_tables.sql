-- uses: listed_tables, actor_accesses
SELECT DISTINCT table_iri, table_name,
    EXISTS (SELECT 1 FROM actor_accesses WHERE target_iri = table_iri) AS is_written
FROM listed_tables
WHERE NOT EXISTS (SELECT 1 FROM actor_accesses WHERE source_iri = table_iri)
