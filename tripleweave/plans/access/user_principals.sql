-- The addresses and groups of each user, with A-Z folded.
SELECT DISTINCT '{ns}user/' || id AS user_iri, ascii_lower(name) AS principal
FROM (
    SELECT id, unnest(emails).value AS name FROM user_directory
    UNION ALL SELECT id, unnest("groups").value FROM user_directory
)
WHERE name IS NOT NULL
