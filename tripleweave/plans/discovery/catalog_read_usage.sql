-- uses: executed_statements, lineage_records, placed_tables, listed_catalogs
SELECT catalog_iri, catalog_name, count(DISTINCT user_iri) AS user_count,
    count(DISTINCT query_iri) AS query_count, count(DISTINCT table_iri) AS table_count
FROM executed_statements
JOIN lineage_records USING (query_iri)
JOIN placed_tables ON table_iri = source_iri
JOIN listed_catalogs USING (catalog_iri)
WHERE user_iri IS NOT NULL
GROUP BY ALL
