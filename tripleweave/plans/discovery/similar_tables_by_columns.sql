-- uses: listed_tables
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY table_iri) AS width
    FROM (SELECT DISTINCT table_iri, unnest(table_columns).column_name AS name FROM listed_tables)
    WHERE name IS NOT NULL
)
SELECT a.table_iri AS table_a, b.table_iri AS table_b, count(*) AS shared_columns,
    count(*) / (a.width + b.width - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.name = b.name AND a.table_iri < b.table_iri
GROUP BY a.table_iri, b.table_iri, a.width, b.width
HAVING 5 * count(*) >= 4 * (a.width + b.width - count(*))
