-- uses: listed_tables
SELECT *
FROM (
    SELECT table_iri AS s,
        unnest(['{type}', '{ns}tableName', '{ns}tableType', '{ns}tableOwnerEmail', '{ns}tableInSchema']) AS p,
        unnest(['{ns}Table', table_name, table_type, table_owner, schema_iri]) AS o,
        unnest([true, false, false, false, true]) AS o_is_iri
    FROM listed_tables
)
WHERE o IS NOT NULL
