-- uses: distinct_triples
SELECT 1 AS pattern_id, * FROM distinct_triples WHERE s = '{ns}table/common/lookups/calendar+days'
UNION ALL SELECT 2, * FROM distinct_triples WHERE o = '{ns}table/common/lookups/calendar+days' AND o_is_iri
UNION ALL SELECT 3, * FROM distinct_triples WHERE p = '{ns}dbrVersion'
UNION ALL SELECT 4, * FROM distinct_triples WHERE p = '{ns}tableType' AND o = 'VIEW' AND NOT o_is_iri
