-- The direction in which data moves: from a table to its readers, and from a writer to its table.
-- uses: actor_accesses
SELECT source_iri AS src, actor AS dst FROM actor_accesses WHERE source_iri IS NOT NULL
UNION SELECT actor, target_iri FROM actor_accesses WHERE target_iri IS NOT NULL
