-- uses: distinct_triples
SELECT s, p, count(*) AS value_count, list(o ORDER BY o) AS found_values
FROM distinct_triples
WHERE p NOT IN ('{type}', '{ns}userEmail') AND p NOT LIKE '%ReadTable' AND p NOT LIKE '%WriteTable'
GROUP BY ALL
HAVING count(*) > 1
