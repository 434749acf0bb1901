-- uses: listed_tables
SELECT *
FROM (
    SELECT '{ns}column/' || table_path || '/' || form_encode(entry.column_name) AS s,
        unnest(['{type}', '{ns}columnName', '{ns}columnDataType', '{ns}inTable']) AS p,
        unnest(['{ns}Column', entry.column_name, entry.data_type, table_iri]) AS o,
        unnest([true, false, false, true]) AS o_is_iri
    FROM (SELECT table_path, table_iri, unnest(table_columns) AS entry FROM listed_tables)
)
WHERE s IS NOT NULL AND o IS NOT NULL
