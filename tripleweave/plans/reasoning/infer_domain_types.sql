-- uses: distinct_triples, predicate_semantics
SELECT s, p, o, true AS o_is_iri, asserted.o_is_iri IS NULL AS is_new
FROM (
    SELECT DISTINCT s, '{type}' AS p, '{ns}' || domain_class AS o
    FROM distinct_triples JOIN predicate_semantics USING (p)
)
LEFT JOIN distinct_triples AS asserted USING (s, p, o)
