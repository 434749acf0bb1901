SELECT iri, kind, count(DISTINCT record_id) AS records
FROM (
    SELECT record_id, unnest(['job', 'task']) AS kind, unnest([
        '{ns}job/' || workspace_id || '/' || job.job_id,
        '{ns}task/' || workspace_id || '/' || job.job_id || '/' || job.task_key
    ]) AS iri
    FROM (SELECT *, entity_metadata.job_info AS job FROM table_lineage)
)
WHERE iri IS NOT NULL
GROUP BY ALL
