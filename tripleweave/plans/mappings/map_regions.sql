SELECT DISTINCT *, true AS o_is_iri
FROM (
    SELECT 'region/' || cloud || '/' || region AS s,
        unnest(['{type}', '{ns}regionCloud']) AS p,
        '{ns}' || unnest([
            'Region',
            CASE lower(cloud) WHEN 'aws' THEN 'AWS' WHEN 'azure' THEN 'Azure' WHEN 'gcp' THEN 'GoogleCloud' END
        ]) AS o
    FROM metastores
)
WHERE s IS NOT NULL AND o IS NOT NULL
