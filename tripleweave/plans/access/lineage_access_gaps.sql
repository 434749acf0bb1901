-- uses: table_dependencies, effective_table_grants, listed_tables, user_principals, user_table_reads
WITH covered AS (
    SELECT DISTINCT table_iri, user_iri
    FROM effective_table_grants JOIN user_principals ON principal = ascii_lower(grantee)
)
SELECT source_iri, target_iri, count(*) AS exposed_users, count(reads.user_iri) AS exposed_readers
FROM table_dependencies
SEMI JOIN listed_tables ON listed_tables.table_iri = source_iri
JOIN covered AS outside ON outside.table_iri = target_iri
ANTI JOIN covered AS inside ON inside.table_iri = source_iri AND inside.user_iri = outside.user_iri
LEFT JOIN user_table_reads AS reads ON reads.table_iri = target_iri AND reads.user_iri = outside.user_iri
GROUP BY ALL
