-- uses: actor_accesses
SELECT actor AS s, '{ns}timestamp' AS p, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS o, false AS o_is_iri
FROM actor_accesses
