-- uses: triples_by_mapping
SELECT s, p, o, o_is_iri FROM triples_by_mapping
