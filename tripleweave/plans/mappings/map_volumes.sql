-- uses: listed_volumes
SELECT *
FROM (
    SELECT volume_iri AS s,
        unnest(['{type}', '{ns}volumeName', '{ns}volumeOwnerEmail', '{ns}volumeInSchema']) AS p,
        unnest(['{ns}Volume', volume_name, volume_owner, schema_iri]) AS o,
        unnest([true, false, false, true]) AS o_is_iri
    FROM listed_volumes
)
WHERE o IS NOT NULL
