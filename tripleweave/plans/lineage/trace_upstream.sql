-- uses: data_flow, listed_tables
WITH RECURSIVE reached(start_iri, node_iri, hops) USING KEY (start_iri, node_iri) AS (
    SELECT DISTINCT dst, src, 1 FROM data_flow JOIN listed_tables ON table_iri = dst
    WHERE table_type = 'MATERIALIZED_VIEW'
    UNION ALL
    SELECT DISTINCT front.start_iri, src, front.hops + 1
    FROM reached AS front
    JOIN data_flow ON dst = front.node_iri
    ANTI JOIN recurring.reached AS seen ON seen.start_iri = front.start_iri AND seen.node_iri = src
)
SELECT * FROM reached
