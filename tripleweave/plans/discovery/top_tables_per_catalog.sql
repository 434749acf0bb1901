-- uses: placed_tables, actor_accesses
SELECT catalog_iri, (row_number() OVER (PARTITION BY catalog_iri ORDER BY readers DESC, table_iri))::INT AS place,
    table_iri, readers
FROM placed_tables
JOIN (SELECT source_iri, count(DISTINCT actor) AS readers FROM actor_accesses GROUP BY ALL) ON source_iri = table_iri
QUALIFY place <= 10
