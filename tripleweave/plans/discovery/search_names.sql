-- uses: build_graph_extended
SELECT DISTINCT s AS node_iri, p, o AS matched_name
FROM build_graph_extended
WHERE p LIKE '%Name' AND regexp_matches(o, '[Ii][Nn][Vv][Oo][Ii][Cc][Ee]')
