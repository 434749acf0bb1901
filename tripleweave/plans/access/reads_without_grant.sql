-- uses: user_table_reads, effective_table_grants, listed_tables
WITH principals AS (
    SELECT '{ns}user/' || id AS user_iri, unnest(emails).value AS principal FROM user_directory
    UNION SELECT '{ns}user/' || id, unnest("groups").value FROM user_directory
),
covered AS (
    SELECT reads.user_iri, table_iri
    FROM user_table_reads AS reads
    JOIN effective_table_grants USING (table_iri)
    JOIN principals ON principals.user_iri = reads.user_iri AND ascii_lower(principal) = ascii_lower(grantee)
)
SELECT user_iri, table_iri, statements, last_read
FROM user_table_reads
SEMI JOIN listed_tables USING (table_iri)
ANTI JOIN covered USING (user_iri, table_iri)
