-- uses: current_flow_triples
SELECT s, p, o, o_is_iri FROM current_flow_triples
