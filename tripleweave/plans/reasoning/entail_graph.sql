-- uses: distinct_triples, class_ancestors, infer_superproperties, infer_domain_types, infer_range_types
WITH direct AS (
    SELECT *, false AS is_new FROM distinct_triples
    UNION ALL SELECT *, true FROM infer_superproperties
    UNION ALL SELECT * FROM infer_domain_types
    UNION ALL SELECT * FROM infer_range_types
)
SELECT s, p, o, o_is_iri, bool_and(is_new) AS is_new
FROM (
    SELECT * FROM direct
    UNION ALL SELECT s, p, ancestor, true, true FROM direct JOIN class_ancestors USING (o) WHERE p = '{type}'
)
GROUP BY ALL
