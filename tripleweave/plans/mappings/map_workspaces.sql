SELECT *
FROM (
    SELECT '{ns}workspace/' || workspace_id AS s,
        unnest(['{type}', '{ns}workspaceName', '{ns}workspaceStatus']) AS p,
        unnest(['{ns}Workspace', workspace_name, status]) AS o,
        unnest([true, false, false]) AS o_is_iri
    FROM workspaces
)
WHERE o IS NOT NULL
