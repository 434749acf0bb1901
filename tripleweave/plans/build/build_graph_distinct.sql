-- uses: build_graph
SELECT s, p, o, o_is_iri, count(*) AS copies FROM build_graph GROUP BY ALL
