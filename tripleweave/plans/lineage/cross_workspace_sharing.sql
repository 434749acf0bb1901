-- uses: actor_accesses
SELECT writer_workspace_id, workspace_id AS reader_workspace_id,
    count(DISTINCT source_iri) AS table_count, count(DISTINCT actor) AS reader_count
FROM actor_accesses
JOIN (SELECT DISTINCT workspace_id AS writer_workspace_id, target_iri AS written FROM actor_accesses)
    ON written = source_iri AND writer_workspace_id <> workspace_id
GROUP BY ALL
