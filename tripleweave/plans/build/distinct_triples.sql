-- The default graph as a set.
-- uses: build_graph
SELECT DISTINCT * FROM build_graph
