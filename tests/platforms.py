"""Small source datasets for tests. All names, addresses and IDs are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleweave.sources.schemas import (
    LISTED_TABLE_KEY,
    SCHEMAS,
    SOURCE_TABLE_KEY,
    TARGET_TABLE_KEY,
)

_record_ids = count()


def write_rows(path: Path, source: str, rows: Iterable[dict]) -> None:
    """Write a source's rows to a single Parquet file. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[source]))
        ),
        path,
    )


def write_sources(folder: Path, **rows_by_source: Iterable[dict]) -> str:
    """Write all twelve source tables. Sources that are not provided are written empty."""
    for source in SCHEMAS:
        write_rows(folder / f"{source}.parquet", source, rows_by_source.get(source, ()))
    return str(folder)


def table_row(name: str, schema: str = "s", **fields) -> dict:
    return dict(zip(LISTED_TABLE_KEY, ("c", schema, name)), **fields)


def statement_row(
    statement: str, user: str | None, time: datetime = datetime(2026, 2, 1), **fields
) -> dict:
    return {
        "workspace_id": "w",
        "statement_id": statement,
        "executed_by_user_id": user,
        "start_time": time,
    } | fields


def lineage_row(
    source: str | None,
    target: str | None = None,
    time: datetime = datetime(2026, 2, 1),
    schema: str = "s",
    **fields,
) -> dict:
    row = {"record_id": next(_record_ids), "workspace_id": "w", "event_time": time}
    for columns, name in ((SOURCE_TABLE_KEY, source), (TARGET_TABLE_KEY, target)):
        if name is not None:
            row |= dict(zip(columns, ("c", schema, name)))
    return row | fields


def generate_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    """Generate random source rows that satisfy only the minimal data contract.

    Values are drawn from small pools to produce duplicate keys, tied versions and lineage cycles. Nullable
    fields are sometimes null, names need URL encoding, and IDs contain slashes that cause IRI collisions.
    """
    rng = random.Random(seed)
    pick, record_ids = rng.choice, count()

    def nullable(value, null_rate=0.15):
        return None if rng.random() < null_rate else value

    def random_array(factory):
        return nullable([nullable(factory()) for _ in range(rng.randrange(6))])

    def generate_with_duplicates(factory, row_count):
        rows = [factory() for _ in range(row_count)]
        return rng.sample(
            rows + rng.sample(rows, row_count // 5), row_count + row_count // 5
        )

    catalogs = ["common", "a b", "a+b", "É/é"]
    schemas = ["lookups", "50%", "Invoice~*", ""]
    tables = [
        "calendar days",
        "INVOICE",
        "İnvoice",
        "t#1",
        "T#1",
        "在庫",
        "📦",
        "～",
        "é",
        "é",
    ]
    workspaces = ["w", "w/x", "v"]
    ids = ["x/1", "1", "<2>", "a b", "a%20b", "3"]
    names = [
        "",
        " pad ",
        'say "hi"',
        "back\\slash",
        "two\r\nlines",
        "tab\t",
        "http://example.org/ontology/user/1",
    ]
    names += ["big invoice", "📦", "～"]
    emails = [
        "ann@example.com",
        "ANN@example.com",
        "bo@example.com",
        "Kim@example.com",
        "kim@example.com",
    ]
    owners = [*emails, "gone@example.com", "team", "Team"]
    privileges = [
        "SELECT",
        "ALL PRIVILEGES",
        "select",
        "USE CATALOG",
        "MODIFY",
        "READ VOLUME",
        "REFRESH",
    ]
    base_times = [
        datetime(2026, 1, 15),
        datetime(2026, 2, 1),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 15),
    ]
    statement_ids = ids + [f"st{number}" for number in range(25)]

    def random_time():
        return pick(base_times) + pick([0, 0, 1, -1]) * timedelta(
            microseconds=pick([1, 120_000, 5 * 10**11])
        )

    def random_grants():
        return random_array(
            lambda: {
                "grantee": nullable(pick(owners)),
                "privilege": nullable(pick(privileges)),
            }
        )

    def random_key(columns, null_rate=0.0):
        return {
            column: nullable(pick(pool), null_rate)
            for column, pool in zip(columns, (catalogs, schemas, tables))
        }

    def random_change_row(id_column, **pools):
        values = {column: nullable(pick(pool)) for column, pool in pools.items()}
        timestamps = {
            "change_time": nullable(random_time()),
            "delete_time": nullable(random_time(), 0.9),
        }
        return {
            "workspace_id": pick(workspaces),
            id_column: pick(ids),
            **values,
            **timestamps,
        }

    def random_lineage_row():
        metadata = {
            "notebook_id": nullable(pick(ids), 0.8),
            "sql_query_id": nullable("saved", 0.3),
            "dlt_pipeline_info": nullable(
                {"dlt_pipeline_id": nullable(pick(ids))}, 0.8
            ),
            "job_info": nullable(
                {"job_id": nullable(pick(ids)), "task_key": nullable(pick(ids))}, 0.6
            ),
        }
        row = lineage_row(
            None,
            time=random_time(),
            workspace_id=pick(workspaces),
            entity_metadata=nullable(metadata),
        )
        row |= random_key(SOURCE_TABLE_KEY, 0.04) | random_key(TARGET_TABLE_KEY, 0.4)
        return row | {
            "record_id": next(record_ids),
            "statement_id": nullable(pick(statement_ids)),
        }

    history = [
        statement_row(
            statement, nullable(pick(ids)), random_time(), workspace_id=workspace
        )
        | {
            "compute": nullable(
                {
                    "warehouse_id": nullable(pick(ids), 0.6),
                    "cluster_id": nullable(pick(ids), 0.3),
                }
            )
        }
        | {
            "total_duration_ms": nullable(pick([0, -1, 10**15])),
            "from_result_cache": nullable(pick([True, False])),
        }
        | {
            "execution_status": nullable("FINISHED"),
            "statement_text": nullable(pick(names)),
        }
        for workspace in workspaces
        for statement in statement_ids[:-3]
    ]
    return {
        "metastores": [
            {
                "metastore_id": key,
                "metastore_name": nullable(pick(names)),
                "grants": random_grants(),
            }
            | {
                "cloud": nullable(pick(["aws", "AWS", "gcp", "Azure", "own"])),
                "region": nullable(pick(["n 1", "s:2"])),
            }
            for key in ids
        ],
        "workspaces": [
            {
                "workspace_id": key,
                "workspace_name": nullable(pick(names)),
                "status": nullable("RUNNING"),
            }
            for key in ("w", "w/x", "unused")
        ],
        "info_catalogs": generate_with_duplicates(
            lambda: {
                "catalog_name": pick(catalogs[:3]),
                "catalog_owner": nullable(pick(owners)),
            }
            | {
                "metastore_id": nullable(pick(ids)),
                "grants": nullable(random_grants(), 0.5),
            },
            5,
        ),
        "info_schemata": generate_with_duplicates(
            lambda: random_key(["catalog_name", "schema_name"])
            | {
                "schema_owner": nullable(pick(owners)),
                "function_names": random_array(lambda: pick(tables)),
                "grants": random_grants(),
            },
            15,
        ),
        "info_tables": generate_with_duplicates(
            lambda: random_key(LISTED_TABLE_KEY)
            | {
                "table_type": nullable(
                    pick(["MANAGED"] * 5 + ["FOREIGN", "VIEW", "MATERIALIZED_VIEW"])
                )
            }
            | {"table_owner": nullable(pick(owners)), "grants": random_grants()}
            | {
                "table_columns": random_array(
                    lambda: {
                        "column_name": nullable(pick(tables[:6])),
                        "data_type": nullable("INT"),
                    }
                )
            },
            150,
        ),
        "info_volumes": generate_with_duplicates(
            lambda: random_key(["volume_catalog", "volume_schema", "volume_name"])
            | {"volume_owner": nullable(pick(owners)), "grants": random_grants()},
            10,
        ),
        "user_directory": generate_with_duplicates(
            lambda: {
                "id": pick(ids[:5]),
                "active": pick([True, False, None]),
                "display_name": nullable(pick(names)),
            }
            | {
                "groups": random_array(
                    lambda: {"value": nullable(pick(["team", "all"]))}
                )
            }
            | {
                "emails": nullable(
                    random_array(lambda: {"value": nullable(pick(emails), 0.5)})
                )
            },
            7,
        ),
        "warehouse_changes": generate_with_duplicates(
            lambda: random_change_row("warehouse_id", warehouse_name=names), 40
        ),
        "cluster_changes": generate_with_duplicates(
            lambda: random_change_row(
                "cluster_id",
                cluster_name=names,
                dbr_version=["9.1", "10.0"],
                owned_by=owners,
            ),
            150,
        ),
        "flow_changes": generate_with_duplicates(
            lambda: random_change_row(
                "pipeline_id", name=names, created_by=owners, run_as=owners
            ),
            120,
        ),
        "query_history": generate_with_duplicates(iter(history).__next__, len(history)),
        "table_lineage": generate_with_duplicates(random_lineage_row, 1200),
    }
