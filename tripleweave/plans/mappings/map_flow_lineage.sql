-- uses: lineage_links
SELECT s, p, o, o_is_iri FROM lineage_links WHERE kind = 'pipeline'
