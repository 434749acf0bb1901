-- The dictionary of encode_graph_terms without its ids, whose values are open.
-- uses: distinct_triples
SELECT term, is_iri, count(*) AS uses
FROM (SELECT unnest([s, p, o]) AS term, unnest([true, true, o_is_iri]) AS is_iri FROM distinct_triples)
GROUP BY ALL
