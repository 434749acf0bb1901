-- uses: table_dependencies
WITH RECURSIVE neighbours AS (
    SELECT unnest([source_iri, target_iri]) AS src, unnest([target_iri, source_iri]) AS dst FROM table_dependencies
),
labels(table_iri, component_iri) USING KEY (table_iri) AS (
    SELECT DISTINCT src, src FROM neighbours
    UNION ALL
    SELECT dst, min(front.component_iri)
    FROM labels AS front
    JOIN neighbours ON src = front.table_iri
    JOIN recurring.labels AS known ON known.table_iri = dst AND front.component_iri < known.component_iri
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_iri) AS component_size FROM labels
