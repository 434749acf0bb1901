SELECT '{ns}user/' || id AS s, p, o, o_is_iri
FROM (
    SELECT id, '{type}' AS p, '{ns}User' AS o, true AS o_is_iri FROM user_directory
    UNION ALL SELECT id, '{ns}userId', id, false FROM user_directory
    UNION ALL SELECT id, '{ns}userEmail', unnest(emails).value, false FROM user_directory
)
WHERE o IS NOT NULL
