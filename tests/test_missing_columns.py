"""Jobs must not silently treat a missing source column as all nulls."""

import pyarrow.parquet as pq
import pytest

from tripleweave.jobs import JOBS
from tripleweave.sources import Files, MissingColumnsError, Sources
from tripleweave.sources.schemas import SCHEMAS

KEY_COLUMNS = {
    "metastore_id",
    "region",
    "workspace_id",
    "catalog_name",
    "table_name",
    "volume_name",
    "id",
    "source_table_name",
}


def copy_with_renamed_columns(source_file, target_file, columns):
    table = pq.read_table(source_file)
    pq.write_table(
        table.rename_columns(
            [f"old_{name}" if name in columns else name for name in table.column_names]
        ),
        target_file,
    )


@pytest.fixture(scope="module")
def without_keys(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("renamed")
    for source in SCHEMAS:
        copy_with_renamed_columns(
            f"{small}/{source}.parquet", folder / f"{source}.parquet", KEY_COLUMNS
        )
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_fails_when_key_column_is_missing(spark, without_keys, name):
    with pytest.raises(MissingColumnsError):
        JOBS[name](spark, without_keys)


@pytest.mark.parametrize(
    "name",
    [
        "build_graph_distinct",
        "reads_without_grant",
        "unused_grants",
        "refresh_graph",
        "stream_user_reads",
    ],
)
def test_job_fails_when_user_column_is_missing(spark, small, tmp_path, name):
    copy_with_renamed_columns(
        f"{small}/query_history.parquet",
        path := tmp_path / "history.parquet",
        {"executed_by_user_id"},
    )
    with pytest.raises(MissingColumnsError, match="query_history: executed_by_user_id"):
        JOBS[name](
            spark,
            Sources.from_folder(spark, small).replace(query_history=Files(str(path))),
        )


def test_job_tolerates_missing_unused_column(spark, small, tmp_path):
    copy_with_renamed_columns(
        f"{small}/query_history.parquet",
        tmp_path / "query_history.parquet",
        {"statement_text"},
    )
    assert not JOBS["map_query_history"](spark, tmp_path).isEmpty()
    assert (
        "statement_text"
        not in Sources.from_folder(spark, str(tmp_path))["query_history"].columns
    )
