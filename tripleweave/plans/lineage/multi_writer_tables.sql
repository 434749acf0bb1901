-- uses: actor_accesses
SELECT target_iri AS table_iri, count(DISTINCT actor) AS writer_count, list(DISTINCT actor ORDER BY actor) AS writers
FROM actor_accesses
WHERE kind <> 'query' AND target_iri IS NOT NULL
GROUP BY ALL
HAVING writer_count > 1
