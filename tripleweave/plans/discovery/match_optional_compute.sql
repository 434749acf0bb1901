-- uses: map_query_history, compute_version_triples
SELECT DISTINCT queries.s AS query_iri, users.o AS user_iri, computes.o AS compute_iri, names.o AS compute_name
FROM map_query_history AS queries
LEFT JOIN map_query_history AS users ON users.s = queries.s AND users.p = '{ns}executedBy'
LEFT JOIN map_query_history AS computes ON computes.s = queries.s AND computes.p = '{ns}queryCompute'
LEFT JOIN (SELECT DISTINCT s, o FROM compute_version_triples WHERE p LIKE '%Name') AS names ON names.s = computes.o
WHERE queries.p = '{type}'
