import os
import time
from datetime import datetime

import pytest

from tests.platforms import (
    generate_edge_case_sources,
    lineage_row,
    statement_row,
    write_rows,
    write_sources,
)
from tests.support import (
    BASE_IRI,
    assert_matches_sql,
    assert_same_rows,
    capture_return_values,
    unreadable,
)
from tripleweave.jobs import JOBS
from tripleweave.streaming import runner
from tripleweave.streaming.runner import StreamOptions

STREAMS = [name for name in JOBS if name.startswith("stream_")]
LOGS = ("table_lineage", "query_history", "flow_changes")


def append_source_files(folder, source, *shard_ids):
    """Append one file per shard ID (0-2) to a source, including late and duplicate rows.

    Each file's modification time is set a month earlier than the previous file's.
    """
    rows = generate_edge_case_sources(seed=1)[source]
    for shard_id in shard_ids:
        file_count = len(list((folder / f"{source}.parquet").glob("*")))
        staging_file = folder / f"{source}.parquet" / "_unfinished"
        write_rows(staging_file, source, rows[shard_id::3])
        backdated_time = time.time() - file_count * 30 * 24 * 3600
        os.utime(staging_file, (backdated_time, backdated_time))
        staging_file.rename(staging_file.with_name(f"{file_count}.parquet"))


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_restarts_and_redelivery(
    spark, awkward, tmp_path, name
):
    def run_stream():
        return JOBS[name](
            spark,
            tmp_path,
            str(tmp_path / "output"),
            StreamOptions(files_per_batch=1, buckets=2),
        )

    for source in LOGS:
        append_source_files(tmp_path, source, 0, 1)
    run_stream()
    # Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint.
    for commit_file in (tmp_path / "output").glob("*/progress/commits/*1*"):
        commit_file.unlink()
    for source in LOGS:
        append_source_files(tmp_path, source, 2, 0)
    assert_matches_sql(run_stream(), awkward, name)
    assert_matches_sql(run_stream(), awkward, name)


@pytest.mark.parametrize("name", STREAMS)
def test_micro_batch_does_not_read_or_rewrite_existing_output(
    spark, awkward, tmp_path, name
):
    def append_and_run(*shard_ids):
        for source in LOGS:
            append_source_files(tmp_path, source, *shard_ids)
        return JOBS[name](
            spark, tmp_path, str(tmp_path / "output"), StreamOptions(buckets=2)
        )

    append_and_run(0, 1)
    with unreadable((tmp_path / "output").glob("*/table/**/*.parquet")):
        result_df = append_and_run(2)
    assert_matches_sql(result_df, awkward, name)


@pytest.mark.parametrize(
    ("first", "second"),
    [("table_lineage", "query_history"), ("query_history", "table_lineage")],
)
def test_stream_join_is_independent_of_source_arrival_order(
    spark, awkward, tmp_path, first, second
):
    def run_stream():
        return JOBS["stream_user_reads"](spark, tmp_path, str(tmp_path / "output"))

    (tmp_path / f"{second}.parquet").mkdir()
    append_source_files(tmp_path, first, 0, 1, 2)
    assert run_stream().isEmpty()
    append_source_files(tmp_path, second, 0, 1, 2)
    assert_matches_sql(run_stream(), awkward, "stream_user_reads")


def assert_state_partitions_scale_with_log(
    spark, reference_folder, folder, monkeypatch, job_name
):
    def run_stream():
        return JOBS[job_name](spark, folder, str(folder / "output"))

    append_source_files(folder, "table_lineage", 0)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        runner,
        "BUCKET_BYTES",
        (folder / "table_lineage.parquet/0.parquet").stat().st_size // num_partitions,
    )
    run_stream()
    append_source_files(folder, "table_lineage", 1, 2, 0)
    assert_matches_sql(run_stream(), reference_folder, job_name)
    assert len(list(folder.glob("output/*/progress/state/0/[0-9]*"))) == num_partitions


def test_table_activity_state_partitions_scale_with_log_size(
    spark, awkward, tmp_path, monkeypatch
):
    assert_state_partitions_scale_with_log(
        spark, awkward, tmp_path, monkeypatch, "stream_table_activity"
    )


def test_unmatched_read_is_stored_once_in_state(spark, tmp_path, monkeypatch):
    reads = [lineage_row("t", statement_id=str(i)) for i in range(50)]
    queries = capture_return_values(monkeypatch, runner.DataStreamWriter, "start")
    JOBS["stream_user_reads"](
        spark,
        write_sources(tmp_path, table_lineage=reads),
        options=StreamOptions(buckets=2),
    )
    state_operators = [
        op
        for progress in queries[0].recentProgress
        for op in progress["stateOperators"]
    ]
    assert sum(op["numRowsUpdated"] for op in state_operators) == len(reads)


def test_statement_is_emitted_once_per_table_not_per_event_time(spark, tmp_path):
    reads = [
        lineage_row("t", time=datetime(2026, 2, day), statement_id="1")
        for day in range(1, 21)
    ]
    folder = write_sources(
        tmp_path, table_lineage=reads, query_history=[statement_row("1", "ann")]
    )
    JOBS["stream_user_reads"](
        spark, folder, f"{tmp_path}/output", StreamOptions(buckets=2)
    )
    state_keys_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/output/user_reads/progress")
        .select("key.*")
    )
    assert_same_rows(
        state_keys_df.selectExpr("count(statement_id)", "count(time)"),
        [(1, len(reads))],
    )


def test_user_reads_with_nulls_and_duplicate_ids(spark, tmp_path):
    def append_and_run(file_index, **rows_by_source):
        for source, rows in rows_by_source.items():
            write_rows(
                tmp_path / f"{source}.parquet" / f"{file_index}.parquet", source, rows
            )
        return JOBS["stream_user_reads"](
            spark, tmp_path, f"{tmp_path}/output", StreamOptions(buckets=2)
        )

    # The users and statements are synthetic test data.
    early = datetime(2026, 1, 1)
    late = datetime(2026, 3, 1)
    statements = [statement_row("1", user) for user in ("ann", "ann", None)]
    statements += [statement_row("", "ann", workspace_id=None)]
    reads = [
        lineage_row("t", time=late, statement_id="1"),
        lineage_row("undated", time=None, statement_id="1"),
        lineage_row("t", time=None, statement_id="", workspace_id=None),
        lineage_row("t", statement_id=None),
        lineage_row("t", schema=None, statement_id="1"),
    ]
    append_and_run(0, query_history=statements, table_lineage=reads)
    reads += [lineage_row("t", time=early, statement_id="1")]
    assert_same_rows(
        append_and_run(
            1,
            query_history=[*statements, statement_row("1", "bo")],
            table_lineage=reads,
        ),
        [
            (BASE_IRI + "user/ann", BASE_IRI + "table/c/s/t", 2, early, late),
            (BASE_IRI + "user/ann", BASE_IRI + "table/c/s/undated", 1, None, None),
            (BASE_IRI + "user/bo", BASE_IRI + "table/c/s/t", 1, early, late),
            (BASE_IRI + "user/bo", BASE_IRI + "table/c/s/undated", 1, None, None),
        ],
    )
