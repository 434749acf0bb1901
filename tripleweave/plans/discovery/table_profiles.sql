-- uses: listed_tables, actor_accesses
SELECT *,
    (SELECT count(DISTINCT actor) FROM actor_accesses WHERE source_iri = table_iri) AS readers,
    (SELECT count(DISTINCT actor) FROM actor_accesses WHERE target_iri = table_iri) AS writers
FROM (
    SELECT table_iri, table_name, schema_iri,
        list_sort(list_distinct(list(table_type))) AS table_types,
        list_sort(list_distinct(list(table_owner))) AS owners
    FROM listed_tables
    GROUP BY ALL
)
