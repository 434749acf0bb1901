-- uses: executed_statements, map_query_lineage, placed_tables
SELECT user_iri, catalog_iri, count(*) AS paths
FROM (SELECT DISTINCT query_iri, user_iri FROM executed_statements WHERE user_iri IS NOT NULL)
JOIN (SELECT DISTINCT s, p, o FROM map_query_lineage) ON s = query_iri
JOIN placed_tables ON table_iri = o
GROUP BY ALL
