-- The triples of each flow's latest version, with that version's time.
-- uses: current_flows
SELECT *
FROM (
    SELECT flow_iri AS s,
        unnest([
            '{type}', '{ns}pipelineId', '{ns}pipelineName', '{ns}pipelineCreatorEmail', '{ns}pipelineRunAsEmail',
            '{ns}pipelineInWorkspace'
        ]) AS p,
        unnest(['{ns}Pipeline', pipeline_id, name, created_by, run_as, '{ns}workspace/' || workspace_id]) AS o,
        unnest([true, false, false, false, false, true]) AS o_is_iri,
        change_time AS version_time
    FROM current_flows
)
WHERE o IS NOT NULL
