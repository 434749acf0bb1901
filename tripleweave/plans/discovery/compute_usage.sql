-- uses: compute_version_triples, match_optional_compute, map_query_lineage
SELECT compute_iri, kind, count(DISTINCT query_iri) AS query_count, count(DISTINCT user_iri) AS user_count,
    count(DISTINCT o) AS table_count
FROM (
    SELECT DISTINCT s AS compute_iri, replace(o, '{ns}', '') AS kind FROM compute_version_triples WHERE p = '{type}'
)
LEFT JOIN match_optional_compute USING (compute_iri)
LEFT JOIN map_query_lineage ON s = query_iri
GROUP BY ALL
