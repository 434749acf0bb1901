-- uses: distinct_triples, predicate_semantics
SELECT DISTINCT s, '{ns}' || unnest(ancestors) AS p, o, o_is_iri
FROM distinct_triples JOIN predicate_semantics USING (p)
