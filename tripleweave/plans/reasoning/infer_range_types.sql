-- uses: distinct_triples, predicate_semantics
SELECT s, p, o, true AS o_is_iri, asserted.o_is_iri IS NULL AS is_new
FROM (
    SELECT DISTINCT links.o AS s, '{type}' AS p, '{ns}' || range_class AS o
    FROM distinct_triples AS links JOIN predicate_semantics USING (p)
    WHERE range_class IS NOT NULL
)
LEFT JOIN distinct_triples AS asserted USING (s, p, o)
