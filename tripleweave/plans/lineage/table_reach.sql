-- Every pair of tables with a chain of one or more edges from the first to the second.
-- uses: table_dependencies
WITH RECURSIVE chains(src, dst) AS (
    SELECT source_iri, target_iri FROM table_dependencies
    UNION SELECT src, target_iri FROM chains JOIN table_dependencies ON source_iri = dst
)
SELECT * FROM chains
