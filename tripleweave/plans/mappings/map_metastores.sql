SELECT *
FROM (
    SELECT '{ns}metastore/' || metastore_id AS s,
        unnest(['{type}', '{ns}metastoreId', '{ns}metastoreName', '{ns}metastoreRegion']) AS p,
        unnest(['{ns}Metastore', metastore_id, metastore_name, 'region/' || cloud || '/' || region]) AS o,
        unnest([true, false, false, true]) AS o_is_iri
    FROM metastores
)
WHERE o IS NOT NULL
