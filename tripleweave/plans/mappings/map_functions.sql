-- uses: listed_schemata
SELECT
    '{ns}function/' || form_encode(catalog_name) || '/' || form_encode(schema_name)
        || '/' || form_encode(function_name) AS s,
    unnest(['{type}', '{ns}functionName', '{ns}functionInSchema']) AS p,
    unnest(['{ns}Function', function_name, schema_iri]) AS o,
    unnest([true, false, true]) AS o_is_iri
FROM (SELECT *, unnest(function_names) AS function_name FROM listed_schemata)
WHERE function_name IS NOT NULL
