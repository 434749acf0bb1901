-- uses: data_flow, listed_tables
WITH RECURSIVE reached(node, hops) USING KEY (node) AS (
    SELECT DISTINCT dst, 1 FROM data_flow JOIN listed_tables ON table_iri = src WHERE table_type = 'FOREIGN'
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN data_flow ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.reached)
)
SELECT node AS node_iri, split_part(replace(node, '{ns}', ''), '/', 1) AS kind, hops FROM reached
