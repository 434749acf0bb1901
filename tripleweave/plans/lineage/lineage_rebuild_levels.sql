-- uses: table_dependencies, lineage_cycles
WITH RECURSIVE members AS (
    SELECT table_iri, coalesce(group_iri, table_iri) AS unit
    FROM (SELECT DISTINCT unnest([source_iri, target_iri]) AS table_iri FROM table_dependencies)
    LEFT JOIN lineage_cycles USING (table_iri)
),
steps AS (
    SELECT feeding.unit AS src, fed.unit AS dst
    FROM table_dependencies
    JOIN members AS feeding ON feeding.table_iri = source_iri
    JOIN members AS fed ON fed.table_iri = target_iri
    WHERE feeding.unit <> fed.unit
),
walks(unit, wave) AS (
    SELECT unit, 0 FROM members UNION SELECT dst, wave + 1 FROM walks JOIN steps ON src = unit
)
SELECT table_iri, max(wave) AS wave FROM members JOIN walks USING (unit) GROUP BY ALL
