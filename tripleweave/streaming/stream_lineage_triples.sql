-- uses: lineage_links
SELECT DISTINCT s, p, o, o_is_iri FROM lineage_links
