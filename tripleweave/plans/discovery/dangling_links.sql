-- uses: distinct_triples
SELECT p, o AS missing_iri, count(*) AS links
FROM distinct_triples
WHERE o_is_iri AND p <> '{type}' AND o NOT IN (SELECT s FROM distinct_triples WHERE p = '{type}')
GROUP BY ALL
