-- uses: distinct_triples
SELECT class_iri, p, instances, count(*) AS instances_with, sum(value_count)::BIGINT AS triples,
    max(value_count) AS max_values, count(*) / instances AS coverage
FROM (SELECT s, o AS class_iri, count(*) OVER (PARTITION BY o) AS instances FROM distinct_triples WHERE p = '{type}')
JOIN (SELECT s, p, count(*) AS value_count FROM distinct_triples WHERE p <> '{type}' GROUP BY ALL) USING (s)
GROUP BY class_iri, p, instances
