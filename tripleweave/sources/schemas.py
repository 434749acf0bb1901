"""Declared schemas for the twelve sources. Timestamps are timezone-naive and represent UTC."""

_GRANTS_DDL = "grants array<struct<grantee: string, privilege: string>>"
_VERSION_COLUMNS_DDL = "change_time timestamp_ntz, delete_time timestamp_ntz"

SCHEMAS = {
    "metastores": f"metastore_id string, metastore_name string, cloud string, region string, {_GRANTS_DDL}",
    "workspaces": "workspace_id string, workspace_name string, status string",
    "info_catalogs": f"catalog_name string, catalog_owner string, metastore_id string, {_GRANTS_DDL}",
    "info_schemata": f"""
        catalog_name string, schema_name string, schema_owner string,
        function_names array<string>, {_GRANTS_DDL}""",
    "info_tables": f"""
        table_catalog string, table_schema string, table_name string, table_type string, table_owner string,
        table_columns array<struct<column_name: string, data_type: string>>, {_GRANTS_DDL}""",
    "info_volumes": f"""
        volume_catalog string, volume_schema string, volume_name string, volume_owner string, {_GRANTS_DDL}""",
    "user_directory": """
        id string, active boolean, display_name string,
        groups array<struct<value: string, display: string>>,
        emails array<struct<value: string, type: string>>""",
    "warehouse_changes": f"workspace_id string, warehouse_id string, warehouse_name string, {_VERSION_COLUMNS_DDL}",
    "cluster_changes": f"""
        workspace_id string, cluster_id string, cluster_name string, dbr_version string, owned_by string,
        {_VERSION_COLUMNS_DDL}""",
    "flow_changes": f"""
        workspace_id string, pipeline_id string, name string, created_by string, run_as string, {_VERSION_COLUMNS_DDL}""",
    "query_history": """
        statement_id string, workspace_id string, executed_by_user_id string,
        compute struct<warehouse_id: string, cluster_id: string>,
        start_time timestamp_ntz, total_duration_ms bigint, execution_status string,
        from_result_cache boolean, statement_text string""",
    "table_lineage": """
        record_id bigint, workspace_id string, statement_id string,
        entity_metadata struct<
            notebook_id: string,
            sql_query_id: string,
            dlt_pipeline_info: struct<dlt_pipeline_id: string>,
            job_info: struct<job_id: string, task_key: string>>,
        source_table_catalog string, source_table_schema string, source_table_name string,
        target_table_catalog string, target_table_schema string, target_table_name string,
        event_time timestamp_ntz""",
}

# Key columns that identify a table in the table listing and as the source or target of a lineage record.
LISTED_TABLE_KEY = ("table_catalog", "table_schema", "table_name")
SOURCE_TABLE_KEY = ("source_table_catalog", "source_table_schema", "source_table_name")
TARGET_TABLE_KEY = ("target_table_catalog", "target_table_schema", "target_table_name")

# Join key that identifies a statement in both query history and lineage.
STATEMENT_KEY = ("workspace_id", "statement_id")

# Event-time column of each append-only source.
LOG_TIME_COLUMNS = {
    "table_lineage": "event_time",
    "query_history": "start_time",
    "warehouse_changes": "change_time",
    "cluster_changes": "change_time",
    "flow_changes": "change_time",
}
