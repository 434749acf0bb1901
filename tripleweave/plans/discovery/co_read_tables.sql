-- uses: map_query_lineage
WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY o) AS readers
    FROM (SELECT DISTINCT s, o FROM map_query_lineage WHERE p = '{ns}queryReadTable')
)
SELECT a.o AS table_a, b.o AS table_b, count(*) AS statements,
    count(*) / (a.readers + b.readers - count(*)) AS jaccard
FROM reads AS a JOIN reads AS b ON a.s = b.s AND a.o < b.o
GROUP BY a.o, b.o, a.readers, b.readers
HAVING count(*) > 1
