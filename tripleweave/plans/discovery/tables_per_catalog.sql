-- uses: placed_tables
SELECT catalog_iri, count(DISTINCT schema_iri) AS schema_count, count(*) AS table_count
FROM placed_tables
GROUP BY ALL
