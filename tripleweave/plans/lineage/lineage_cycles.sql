-- uses: table_reach, table_dependencies
SELECT there.src AS table_iri, min(there.dst) AS group_iri, count(*) AS group_size,
    there.src IN (SELECT source_iri FROM table_dependencies WHERE source_iri = target_iri) AS feeds_itself
FROM table_reach AS there JOIN table_reach AS back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
