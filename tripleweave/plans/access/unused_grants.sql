-- uses: listed_tables, listed_schemata, listed_catalogs, user_principals, user_table_reads
WITH granted AS (
    SELECT DISTINCT securable_iri, entry.grantee AS grantee, entry.privilege AS privilege, granted_on
    FROM (
        SELECT table_iri AS securable_iri, unnest(grants) AS entry, 'table' AS granted_on FROM listed_tables
        UNION ALL SELECT schema_iri, unnest(grants), 'schema' FROM listed_schemata
        UNION ALL SELECT catalog_iri, unnest(grants), 'catalog' FROM listed_catalogs
    )
    WHERE entry.privilege IN ('SELECT', 'ALL PRIVILEGES') AND entry.grantee IS NOT NULL
),
used AS (
    SELECT principal, unnest([table_iri, '{ns}schema/' || path[-3] || '/' || path[-2], '{ns}catalog/' || path[-3]]) AS iri
    FROM (SELECT *, string_split(table_iri, '/') AS path FROM user_table_reads) JOIN user_principals USING (user_iri)
)
SELECT granted.*, (SELECT count(*) FROM user_principals WHERE principal = ascii_lower(grantee)) AS covered_users
FROM granted
ANTI JOIN used ON iri = securable_iri AND used.principal = ascii_lower(grantee)
