-- uses: executed_statements
SELECT *, false AS o_is_iri
FROM (
    SELECT query_iri AS s,
        '{ns}' || unnest(['executionStatus', 'statementText', 'durationMs', 'fromResultCache', 'startTime']) AS p,
        unnest([
            execution_status, statement_text, total_duration_ms::VARCHAR, from_result_cache::VARCHAR,
            strftime(start_time, '%Y-%m-%dT%H:%M:%S.%fZ')
        ]) AS o
    FROM executed_statements
)
WHERE o IS NOT NULL
