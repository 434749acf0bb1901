-- uses: current_flow_triples
SELECT * FROM current_flow_triples
