SELECT id, active, display_name,
    [entry.value FOR entry IN "groups"] AS "groups",
    [entry.value FOR entry IN emails] AS emails
FROM user_directory
