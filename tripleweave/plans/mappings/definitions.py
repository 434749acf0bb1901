"""Mappings from the platform's source tables to triples, one per node or edge type.

The classes and predicates named here are the graph's public vocabulary; downstream consumers depend on them.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, inline, lit

from tripleweave.functions.iri import encode_segments
from tripleweave.functions.text import ascii_lower
from tripleweave.operators.changelog import latest_per_key
from tripleweave.operators.mapping import Mapping
from tripleweave.operators.terms import Each, FirstOf, Node, Template, Value
from tripleweave.sources.schemas import (
    LISTED_TABLE_KEY,
    LOG_TIME_COLUMNS,
    SOURCE_TABLE_KEY,
    STATEMENT_KEY,
    TARGET_TABLE_KEY,
)
from tripleweave.sources.users import DIRECTORY_FIELDS, user_records

_WORKSPACE = Node("workspace", "workspace_id")
_METASTORE = Node("metastore", "metastore_id")
_CATALOG = Node("catalog", "catalog_name")
_SCHEMA = Node("schema", "catalog_name", "schema_name")
_REGION = Node("region", "cloud", "region")
_STATEMENT = Node("query", *STATEMENT_KEY)

# Containment hierarchy

METASTORES = Mapping(
    "map_metastores",
    source="metastores",
    subject=_METASTORE,
    rdf_class="Metastore",
    properties=[
        ("metastoreId", Value("metastore_id")),
        ("metastoreName", Value("metastore_name")),
        ("metastoreRegion", _REGION),
    ],
)

CATALOGS = Mapping(
    "map_catalogs",
    source="info_catalogs",
    subject=_CATALOG,
    rdf_class="Catalog",
    properties=[
        ("catalogName", Value("catalog_name")),
        ("catalogOwnerEmail", Value("catalog_owner")),
    ],
)

CATALOG_METASTORE = Mapping(
    "map_catalog_metastore",
    source="info_catalogs",
    subject=_CATALOG,
    properties=[("inMetastore", _METASTORE)],
)

SCHEMATA = Mapping(
    "map_schemata",
    source="info_schemata",
    subject=_SCHEMA,
    rdf_class="Schema",
    properties=[
        ("schemaName", Value("schema_name")),
        ("schemaOwnerEmail", Value("schema_owner")),
        ("inCatalog", _CATALOG),
    ],
)

TABLES = Mapping(
    "map_tables",
    source="info_tables",
    subject=Node("table", *LISTED_TABLE_KEY),
    rdf_class="Table",
    properties=[
        ("tableName", Value("table_name")),
        ("tableType", Value("table_type")),
        ("tableOwnerEmail", Value("table_owner")),
        ("tableInSchema", Node("schema", "table_catalog", "table_schema")),
    ],
)

VOLUMES = Mapping(
    "map_volumes",
    source="info_volumes",
    subject=Node("volume", "volume_catalog", "volume_schema", "volume_name"),
    rdf_class="Volume",
    properties=[
        ("volumeName", Value("volume_name")),
        ("volumeOwnerEmail", Value("volume_owner")),
        ("volumeInSchema", Node("schema", "volume_catalog", "volume_schema")),
    ],
)


def _explode_columns(tables: DataFrame) -> DataFrame:
    """Explode ``table_columns``, encoding the three-part table name once per table instead of once per column."""
    return (
        tables.select(
            encode_segments(*LISTED_TABLE_KEY).alias("table_path"), "table_columns"
        )
        .select("table_path", inline("table_columns"))
        .withColumn("column_path", encode_segments("column_name"))
    )


COLUMNS = Mapping(
    "map_columns",
    source="info_tables",
    derive=_explode_columns,
    derive_reads=(
        *LISTED_TABLE_KEY,
        "table_columns.column_name",
        "table_columns.data_type",
    ),
    subject=Template("column/", "table_path", "column_path"),
    rdf_class="Column",
    properties=[
        ("columnName", Value("column_name")),
        ("columnDataType", Value("data_type")),
        ("inTable", Template("table/", "table_path")),
    ],
)


def build_flat_columns_mapping(listing: str | DataFrame) -> Mapping:
    """Adapt ``COLUMNS`` to a table with one row per column, such as ``information_schema.columns``.

    The mapping reads ``table_catalog, table_schema, table_name, column_name, data_type``.
    """
    path_exprs = {
        "table_path": encode_segments(*LISTED_TABLE_KEY),
        "column_path": encode_segments("column_name"),
    }
    fields = (*LISTED_TABLE_KEY, "column_name", "data_type")
    return replace(
        COLUMNS,
        source=listing,
        derive=lambda df: df.withColumns(path_exprs),
        derive_reads=fields,
    )


def _explode_functions(schemata: DataFrame) -> DataFrame:
    return schemata.withColumn("function_name", explode("function_names"))


FUNCTIONS = Mapping(
    "map_functions",
    source="info_schemata",
    derive=_explode_functions,
    derive_reads=("catalog_name", "schema_name", "function_names"),
    subject=Node("function", "catalog_name", "schema_name", "function_name"),
    rdf_class="Function",
    properties=[
        ("functionName", Value("function_name")),
        ("functionInSchema", _SCHEMA),
    ],
)

# Maps each cloud name used in the sources to its ontology individual.
CLOUDS = {"aws": "AWS", "azure": "Azure", "gcp": "GoogleCloud"}


def _with_cloud_individual(metastores: DataFrame) -> DataFrame:
    cloud_lookup = create_map(*(lit(name) for pair in CLOUDS.items() for name in pair))
    return metastores.withColumn("cloud_individual", cloud_lookup[ascii_lower("cloud")])


REGIONS = Mapping(
    "map_regions",
    source="metastores",
    derive=_with_cloud_individual,
    derive_reads=("cloud", "region"),
    subject=_REGION,
    rdf_class="Region",
    properties=[("regionCloud", Template("", "cloud_individual"))],
    distinct=True,
)

# Workspaces, users and compute

WORKSPACES = Mapping(
    "map_workspaces",
    source="workspaces",
    subject=_WORKSPACE,
    rdf_class="Workspace",
    properties=[
        ("workspaceName", Value("workspace_name")),
        ("workspaceStatus", Value("status")),
    ],
)

USERS = Mapping(
    "map_users",
    source="user_directory",
    derive=user_records,
    derive_reads=DIRECTORY_FIELDS,
    subject=Node("user", "id"),
    rdf_class="User",
    properties=[("userId", Value("id")), ("userEmail", Each("emails"))],
)

WAREHOUSES = Mapping(
    "map_warehouses",
    source="warehouse_changes",
    subject=Node("warehouse", "workspace_id", "warehouse_id"),
    rdf_class="Warehouse",
    properties=[
        ("warehouseId", Value("warehouse_id")),
        ("warehouseName", Value("warehouse_name")),
        ("warehouseInWorkspace", _WORKSPACE),
    ],
)

CLUSTERS = Mapping(
    "map_clusters",
    source="cluster_changes",
    subject=Node("cluster", "workspace_id", "cluster_id"),
    rdf_class="Cluster",
    properties=[
        ("clusterId", Value("cluster_id")),
        ("clusterName", Value("cluster_name")),
        ("dbrVersion", Value("dbr_version")),
        ("clusterOwnerEmail", Value("owned_by")),
        ("clusterInWorkspace", _WORKSPACE),
    ],
)

# Entity key and version ordering for each change log: change time first, then every mapped value.
WAREHOUSE_KEY = ("workspace_id", "warehouse_id")
WAREHOUSE_ORDER = ("change_time", "warehouse_name")
CLUSTER_KEY = ("workspace_id", "cluster_id")
CLUSTER_ORDER = ("change_time", "cluster_name", "dbr_version", "owned_by")
FLOW_KEY = ("workspace_id", "pipeline_id")
FLOW_ORDER = ("change_time", "name", "created_by", "run_as")


def latest_flows(changes: DataFrame) -> DataFrame:
    """Return the latest version of each flow, breaking ties on all mapped values for a deterministic result."""
    return latest_per_key(changes.select(*FLOW_KEY, *FLOW_ORDER), FLOW_KEY, FLOW_ORDER)


FLOWS = Mapping(
    "map_flows",
    source="flow_changes",
    derive=latest_flows,
    derive_reads=FLOW_KEY + FLOW_ORDER,
    subject=Node("pipeline", *FLOW_KEY),
    rdf_class="Pipeline",
    properties=[
        ("pipelineId", Value("pipeline_id")),
        ("pipelineName", Value("name")),
        ("pipelineCreatorEmail", Value("created_by")),
        ("pipelineRunAsEmail", Value("run_as")),
        ("pipelineInWorkspace", _WORKSPACE),
    ],
)

STATEMENT_COMPUTE = FirstOf(
    Node("warehouse", "workspace_id", "compute.warehouse_id"),
    Node("cluster", "workspace_id", "compute.cluster_id"),
)

QUERY_HISTORY = Mapping(
    "map_query_history",
    source="query_history",
    subject=_STATEMENT,
    rdf_class="Query",
    properties=[
        ("statementId", Value("statement_id")),
        ("executedBy", Node("user", "executed_by_user_id")),
        ("executedInWorkspace", _WORKSPACE),
        ("queryCompute", STATEMENT_COMPUTE),
    ],
    keyed=True,
)

# Lineage


def _build_lineage_mapping(
    name: str, actor: Node, metadata_field: str, *extra_properties: tuple[str, Node]
) -> Mapping:
    """Build a mapping of one actor type's table reads and writes, from records where ``metadata_field`` is set."""
    return Mapping(
        name,
        source="table_lineage",
        where=f"entity_metadata.{metadata_field}",
        subject=actor,
        properties=[
            (f"{actor.kind}ReadTable", Node("table", *SOURCE_TABLE_KEY)),
            (f"{actor.kind}WriteTable", Node("table", *TARGET_TABLE_KEY)),
            *extra_properties,
        ],
    )


NOTEBOOK_LINEAGE = _build_lineage_mapping(
    "map_notebook_lineage",
    Node("notebook", "workspace_id", "entity_metadata.notebook_id"),
    "notebook_id",
)
QUERY_LINEAGE = _build_lineage_mapping("map_query_lineage", _STATEMENT, "sql_query_id")
FLOW_LINEAGE = _build_lineage_mapping(
    "map_flow_lineage",
    Node(
        "pipeline", "workspace_id", "entity_metadata.dlt_pipeline_info.dlt_pipeline_id"
    ),
    "dlt_pipeline_info",
)
LINEAGE = (NOTEBOOK_LINEAGE, QUERY_LINEAGE, FLOW_LINEAGE)

READ_PREDICATES = ("notebookReadTable", "queryReadTable", "pipelineReadTable")
WRITE_PREDICATES = ("notebookWriteTable", "queryWriteTable", "pipelineWriteTable")

_JOB = Node("job", "workspace_id", "entity_metadata.job_info.job_id")
_TASK = Node("task", *_JOB.inputs, "entity_metadata.job_info.task_key")

# Opt-in only, because the ontology has no terms for jobs.
JOB_LINEAGE = (
    _build_lineage_mapping("map_job_lineage", _JOB, "job_info.job_id"),
    _build_lineage_mapping(
        "map_job_lineage", _TASK, "job_info.task_key", ("taskInJob", _JOB)
    ),
)

LINEAGE_TIMES = tuple(
    Mapping(
        "map_lineage_time",
        source=mapping.source,
        where=mapping.where,
        subject=mapping.subject,
        properties=[("timestamp", Value("event_time"))],
    )
    for mapping in LINEAGE
)

# Statement columns omitted from the default graph. Also serves as an example of a custom mapping.
STATEMENT_DETAILS = Mapping(
    "map_custom_columns",
    source="query_history",
    subject=_STATEMENT,
    properties=[
        ("executionStatus", Value("execution_status")),
        ("statementText", Value("statement_text")),
        ("durationMs", Value("total_duration_ms")),
        ("fromResultCache", Value("from_result_cache")),
        ("startTime", Value("start_time")),
    ],
    keyed=True,
)

DEFAULT_MAPPINGS = (
    METASTORES,
    CATALOGS,
    SCHEMATA,
    TABLES,
    VOLUMES,
    WORKSPACES,
    USERS,
    WAREHOUSES,
    CLUSTERS,
    FLOWS,
    QUERY_HISTORY,
    *LINEAGE,
)
LOG_MAPPINGS = tuple(
    mapping for mapping in DEFAULT_MAPPINGS if mapping.source in LOG_TIME_COLUMNS
)
OPTIONAL_MAPPINGS = (COLUMNS, CATALOG_METASTORE, REGIONS, FUNCTIONS, *LINEAGE_TIMES)
OPTIONAL_MAPPING_NAMES = tuple(
    dict.fromkeys(mapping.name for mapping in OPTIONAL_MAPPINGS)
)


def select_mappings(include: Iterable[str | Mapping] = ()) -> tuple[Mapping, ...]:
    """Return the default mappings plus ``include``, which accepts optional mapping names and custom mappings."""
    include = list(include)
    names = {item for item in include if isinstance(item, str)}
    if unknown := sorted(names - set(OPTIONAL_MAPPING_NAMES)):
        raise ValueError(
            f"unknown optional mappings {unknown}; choose from {list(OPTIONAL_MAPPING_NAMES)}"
        )
    optional = [mapping for mapping in OPTIONAL_MAPPINGS if mapping.name in names]
    return (
        *DEFAULT_MAPPINGS,
        *optional,
        *(item for item in include if isinstance(item, Mapping)),
    )
