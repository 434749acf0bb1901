-- uses: distinct_triples
SELECT p, o_is_iri, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects
FROM distinct_triples
GROUP BY ALL
