-- uses: distinct_triples, class_ancestors
SELECT DISTINCT s, p, ancestor AS o, o_is_iri
FROM distinct_triples JOIN class_ancestors USING (o)
WHERE p = '{type}'
