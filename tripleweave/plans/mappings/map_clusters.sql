-- uses: compute_version_triples
SELECT s, p, o, o_is_iri FROM compute_version_triples WHERE kind = 'cluster'
