-- uses: lineage_records
SELECT *
FROM (
    SELECT unnest([job, job, task, task, task]) AS s,
        '{ns}' || unnest(['jobReadTable', 'jobWriteTable', 'taskReadTable', 'taskWriteTable', 'taskInJob']) AS p,
        unnest([source_iri, target_iri, source_iri, target_iri, job]) AS o,
        true AS o_is_iri
    FROM (
        SELECT *, workspace_id || '/' || entity_metadata.job_info.job_id AS path,
            '{ns}job/' || path AS job, '{ns}task/' || path || '/' || entity_metadata.job_info.task_key AS task
        FROM lineage_records
    )
)
WHERE s IS NOT NULL AND o IS NOT NULL
