-- uses: executed_statements
SELECT *
FROM (
    SELECT query_iri AS s,
        unnest(['{type}', '{ns}statementId', '{ns}executedBy', '{ns}executedInWorkspace', '{ns}queryCompute']) AS p,
        unnest(['{ns}Query', statement_id, user_iri, '{ns}workspace/' || workspace_id, compute_iri]) AS o,
        unnest([true, false, true, true, true]) AS o_is_iri
    FROM executed_statements
)
WHERE o IS NOT NULL
