"""Check job output against hand-computed results. All names and email addresses are synthetic."""

from datetime import date, datetime

import pytest

from tests.platforms import lineage_row, statement_row, table_row, write_sources
from tests.support import BASE_IRI, assert_same_rows
from tripleweave.functions.iri import RDF_TYPE
from tripleweave.jobs import JOBS
from tripleweave.plans.mappings.definitions import JOB_LINEAGE

RAW = "table/c/s/raw"
MART = "table/c/s/mart"
IDLE = "table/c/unlisted/Invoices"
GONE = "table/c/s/gone"


def day(day_of_month):
    return datetime(2026, 2, day_of_month)


def grants(*grantees, privilege="SELECT"):
    return [{"grantee": grantee, "privilege": privilege} for grantee in grantees]


def user(user_id, email, *groups, active=True):
    return {
        "id": user_id,
        "active": active,
        "emails": [{"value": email}],
        "groups": [{"value": name} for name in groups],
    }


def version_row(entity_type, day_of_month, **overrides):
    return {
        "workspace_id": "w",
        f"{entity_type}_id": "1",
        "change_time": day_of_month and day(day_of_month),
    } | overrides


def short(value):
    if isinstance(value, list | tuple):
        return tuple(map(short, value))
    return (
        value.removeprefix(BASE_IRI).replace(RDF_TYPE, "a")
        if isinstance(value, str)
        else value
    )


@pytest.fixture(scope="module")
def platform(spark, tmp_path_factory):
    """Write the source tables for a small example platform.

    Ann has read access to all tables; Bo and Cy only to ``mart``, which a notebook and a pipeline populate from ``raw``.
    """
    query_metadata = {"sql_query_id": "q"}
    job_metadata = {"job_info": {"job_id": "j", "task_key": "a/b"}}
    ann_read = lineage_row(
        "raw", time=day(1), statement_id="1", entity_metadata=query_metadata
    )
    return write_sources(
        tmp_path_factory.mktemp("platform"),
        workspaces=[{"workspace_id": "w"}],
        info_catalogs=[
            {
                "catalog_name": "c",
                "catalog_owner": "admins",
                "grants": grants("ANN@example.com"),
            }
        ],
        info_schemata=[
            {
                "catalog_name": "c",
                "schema_name": "s",
                "grants": grants("sales", privilege="select"),
            }
        ],
        info_tables=[
            table_row(
                "raw", table_owner="Ann@example.com", grants=grants("nobody", None)
            ),
            table_row(
                "mart",
                table_owner="cy@example.com",
                grants=grants("Sales", "ANN@example.com"),
            ),
            table_row(
                "mart",
                table_owner="left@example.com",
                grants=grants("cy@example.com", privilege="ALL PRIVILEGES"),
            ),
            table_row("Invoices", schema="unlisted"),
        ],
        user_directory=[
            user("ann", "ann@example.com"),
            user("bo", "bo@example.com", "sales"),
            user("cy", "cy@example.com", "sales", active=None),
        ],
        warehouse_changes=[
            version_row("warehouse", 1, warehouse_name="old"),
            version_row("warehouse", 2, warehouse_name=""),
        ],
        cluster_changes=[version_row("cluster", 1)],
        query_history=[
            *2
            * [
                statement_row(
                    "1", "ann", compute={"warehouse_id": "1", "cluster_id": "1"}
                )
            ],
            statement_row("2", "bo"),
            statement_row("3", None, compute={"warehouse_id": "1"}),
        ],
        table_lineage=[
            ann_read,
            ann_read,
            lineage_row(
                "raw", time=day(2), statement_id="2", entity_metadata=query_metadata
            ),
            lineage_row(
                "raw", time=day(3), statement_id="2", entity_metadata=query_metadata
            ),
            lineage_row("mart", time=day(3), statement_id="2"),
            lineage_row("raw", "mart", day(4), entity_metadata={"notebook_id": "n"}),
            lineage_row(
                None,
                "mart",
                day(5),
                entity_metadata={"dlt_pipeline_info": {"dlt_pipeline_id": "f"}},
            ),
            lineage_row(
                "gone",
                "raw",
                day(6),
                workspace_id="v",
                entity_metadata={"notebook_id": "m"} | job_metadata,
            ),
        ],
    )


EXPECTED = {
    "effective_table_grants": [
        (RAW, "nobody", "table"),
        (RAW, "ANN@example.com", "catalog"),
        (MART, "Sales", "table"),
        (MART, "ANN@example.com", "table"),
        (MART, "cy@example.com", "table"),
        (IDLE, "ANN@example.com", "catalog"),
    ],
    "reads_without_grant": [("user/bo", RAW, 1, day(3))],
    "orphaned_assets": [
        (MART, "tableOwnerEmail", "cy@example.com", "inactive"),
        (MART, "tableOwnerEmail", "left@example.com", "unknown"),
    ],
    "unused_grants": [
        (RAW, "nobody", "SELECT", "table", 0),
        (MART, "ANN@example.com", "SELECT", "table", 1),
        (MART, "cy@example.com", "ALL PRIVILEGES", "table", 1),
    ],
    "lineage_access_gaps": [(RAW, MART, 2, 1)],
    "catalog_read_usage": [("catalog/c", "c", 2, 2, 1)],
    "compute_usage": [
        ("warehouse/w/1", "Warehouse", 2, 1, 1),
        ("cluster/w/1", "Cluster", 0, 0, 0),
    ],
    "match_optional_compute": [
        ("query/w/1", "user/ann", "warehouse/w/1", "old"),
        ("query/w/1", "user/ann", "warehouse/w/1", ""),
        ("query/w/2", "user/bo", None, None),
        ("query/w/3", None, "warehouse/w/1", "old"),
        ("query/w/3", None, "warehouse/w/1", ""),
    ],
    "tables_per_catalog": [("catalog/c", 1, 2)],
    "unread_tables": [(MART, "mart", True), (IDLE, "Invoices", False)],
    "search_names": [(IDLE, "tableName", "Invoices")],
    "table_profiles": [
        (RAW, "raw", "schema/c/s", [], ["Ann@example.com"], 3, 1),
        (MART, "mart", "schema/c/s", [], ["cy@example.com", "left@example.com"], 0, 2),
        (IDLE, "Invoices", "schema/c/unlisted", [], [], 0, 0),
    ],
    "dangling_links": [
        ("tableInSchema", "schema/c/unlisted", 1),
        ("notebookReadTable", GONE, 1),
    ],
    "conflicting_values": [
        (MART, "tableOwnerEmail", 2, ["cy@example.com", "left@example.com"]),
        ("warehouse/w/1", "warehouseName", 2, ["", "old"]),
    ],
    "table_dependencies": [
        (RAW, MART, 1, day(4), False),
        (GONE, RAW, 1, day(6), False),
    ],
    "lineage_edge_history": [
        ("query/w/1", "queryReadTable", RAW, 1, 1, day(1), day(1)),
        ("query/w/2", "queryReadTable", RAW, 2, 2, day(2), day(3)),
        ("notebook/w/n", "notebookReadTable", RAW, 1, 1, day(4), day(4)),
        ("notebook/w/n", "notebookWriteTable", MART, 1, 1, day(4), day(4)),
        ("pipeline/w/f", "pipelineWriteTable", MART, 1, 1, day(5), day(5)),
        ("notebook/v/m", "notebookReadTable", GONE, 1, 1, day(6), day(6)),
        ("notebook/v/m", "notebookWriteTable", RAW, 1, 1, day(6), day(6)),
    ],
    "mint_job_task_iris": [("job/v/j", "job", 1), ("task/v/j/a/b", "task", 1)],
    "map_job_lineage": [
        ("job/v/j", "jobReadTable", GONE, True),
        ("job/v/j", "jobWriteTable", RAW, True),
        ("task/v/j/a/b", "taskReadTable", GONE, True),
        ("task/v/j/a/b", "taskWriteTable", RAW, True),
        ("task/v/j/a/b", "taskInJob", "job/v/j", True),
    ],
    "map_schemata": [
        ("schema/c/s", "a", "Schema", True),
        ("schema/c/s", "schemaName", "s", False),
        ("schema/c/s", "inCatalog", "catalog/c", True),
    ],
    "map_query_lineage": 2
    * [
        ("query/w/1", "queryReadTable", RAW, True),
        ("query/w/2", "queryReadTable", RAW, True),
    ],
    "multi_writer_tables": [(MART, 2, ["notebook/w/n", "pipeline/w/f"])],
    "cross_workspace_sharing": [("v", "w", 1, 3)],
    "stale_tables": [(MART, day(5), 1, day(6))],
    "stream_user_reads": [
        ("user/ann", RAW, 1, day(1), day(1)),
        ("user/bo", RAW, 1, day(2), day(3)),
        ("user/bo", MART, 1, day(3), day(3)),
    ],
    "stream_table_activity": [
        *(
            (table, date(2026, 2, day_of_month), 1, 0)
            for table, day_of_month in [
                (RAW, 1),
                (RAW, 2),
                (RAW, 3),
                (MART, 3),
                (RAW, 4),
                (GONE, 6),
            ]
        ),
        *(
            (table, date(2026, 2, day_of_month), 0, 1)
            for table, day_of_month in [(MART, 4), (MART, 5), (RAW, 6)]
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, platform, name):
    assert_same_rows(map(short, JOBS[name](spark, platform).collect()), EXPECTED[name])


def test_class_summary_counts_nodes_and_values_separately(spark, platform):
    assert ("Table", "tableOwnerEmail", 3, 2, 3, 2, 2 / 3) in map(
        short, JOBS["graph_class_summary"](spark, platform).collect()
    )


def test_build_graph_can_include_job_lineage(spark, platform):
    base_df = JOBS["build_graph"](spark, platform)
    extended_df = JOBS["build_graph"](
        spark, platform, table="with_jobs", include=JOB_LINEAGE
    )
    assert_same_rows(
        map(short, extended_df.exceptAll(base_df).collect()),
        EXPECTED["map_job_lineage"],
    )


def test_top_tables_breaks_ties_by_ascending_iri(spark, tmp_path):
    table_names = "abcdefghijk"
    folder = write_sources(
        tmp_path,
        info_schemata=[{"catalog_name": "c", "schema_name": "s"}],
        info_tables=map(table_row, table_names),
        table_lineage=[
            lineage_row(name, entity_metadata={"notebook_id": str(i)})
            for i, name in enumerate(table_names + "k")
        ],
    )
    expected = [
        ("catalog/c", rank, f"table/c/s/{name}", 1 + (name == "k"))
        for rank, name in enumerate("kabcdefghi", 1)
    ]
    assert_same_rows(
        map(short, JOBS["top_tables_per_catalog"](spark, folder).collect()), expected
    )


def test_access_graph_maps_grants_and_principals(spark, tmp_path):
    catalog_grants = (
        2 * grants("A b", privilege="USE CATALOG")
        + grants("x@y", privilege="SELEKT")
        + grants(None)
    )
    folder = write_sources(
        tmp_path,
        info_catalogs=[{"catalog_name": "c/d", "grants": catalog_grants}],
        user_directory=[user("u 1", None, "a B", "A B", active=False)],
    )
    known_grant = "grant/catalog/c%2Fd/A+b/USE+CATALOG"
    unknown_grant = "grant/catalog/c%2Fd/x%40y/SELEKT"
    expected = [
        (known_grant, "a", "CatalogUseCatalog"),
        (known_grant, "a", "UseCatalog"),
        (known_grant, "grantedOn", "catalog/c%2Fd"),
        (known_grant, "grantedTo", "principal/a+b"),
        (unknown_grant, "a", "SecurablePrivilege"),
        (unknown_grant, "grantedOn", "catalog/c%2Fd"),
        (unknown_grant, "grantedTo", "principal/x%40y"),
        ("user/u 1", "hasPrincipal", "principal/a+b"),
    ]
    assert_same_rows(
        map(short, JOBS["build_access_graph"](spark, folder).collect()),
        [(*row, True) for row in expected],
    )


def test_validity_periods_end_on_value_change_null_or_deletion(spark, tmp_path):
    same_hour_time = day(2).replace(minute=30)
    changes = [
        version_row("warehouse", None, warehouse_name="undated"),
        version_row("warehouse", 1, warehouse_name="a"),
        version_row("warehouse", 1, warehouse_name="b"),
        version_row("warehouse", 2, warehouse_name="b"),
        version_row("warehouse", 2, warehouse_name="c", change_time=same_hour_time),
        version_row("warehouse", 3),
        version_row("warehouse", 4, warehouse_name="c"),
        version_row("warehouse", 5, warehouse_name="z"),
        version_row("warehouse", 5, warehouse_name="c", delete_time=day(5)),
        version_row("warehouse", 6, warehouse_name="c"),
    ]
    folder = write_sources(
        tmp_path,
        warehouse_changes=2 * changes,
        flow_changes=[version_row("pipeline", 1, run_as="x")],
    )
    history_rows = [
        short(row) for row in JOBS["build_graph_history"](spark, folder).collect()
    ]
    assert_same_rows(
        [
            (o, *period)
            for _, p, o, _, *period in history_rows
            if p in ("a", "warehouseName", "pipelineRunAsEmail")
        ],
        [
            ("b", day(1), same_hour_time),
            ("c", same_hour_time, day(3)),
            ("c", day(4), day(5)),
            ("c", day(6), None),
            ("Warehouse", day(1), day(5)),
            ("Warehouse", day(6), None),
            ("Pipeline", day(1), None),
            ("x", day(1), None),
        ],
    )
