-- Every read and write link, once for each record that gives it.
-- uses: actor_accesses
SELECT *
FROM (
    SELECT actor AS s,
        '{ns}' || kind || unnest(['ReadTable', 'WriteTable']) AS p,
        unnest([source_iri, target_iri]) AS o,
        true AS o_is_iri, kind, record_id, event_time
    FROM actor_accesses
)
WHERE o IS NOT NULL
