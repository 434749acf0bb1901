from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, configured, local_path, physical_plan
from tripleweave.storage.batches import BatchTable
from tripleweave.storage.scratch import Saved, scratch_scope, get_scratch_root
from tripleweave.storage.tables import cluster, exporting, save_table
from tripleweave.storage.versions import ConcurrentWriteError, VersionedFolder


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_result = Saved(spark.range(2))
    with scratch_scope():
        inner_result = Saved(spark.range(5), total=F.sum("id"))
        scratch_file = local_path(inner_result.rows.inputFiles()[0])
        assert (inner_result.count, inner_result.metrics) == (5, {"total": 10})
        assert scratch_file.exists() and scratch_file.is_relative_to(
            Path(spark.conf.get("spark.checkpoint.dir"))
        )
    assert not scratch_file.exists() and outer_result.rows.count() == 2


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_table_is_replaced_atomically_and_previous_version_stays_readable(
    spark, tmp_path
):
    output_dir = str(tmp_path / "with space")
    first_df = save_table(spark.range(3), "numbers", output_dir, "First")
    save_table(spark.range(5), "numbers", output_dir, "It's the second")
    assert (first_df.count(), spark.table("numbers").count()) == (3, 5)
    assert spark.catalog.getTable("numbers").description == "It's the second"

    (superseded_path,) = VersionedFolder(spark, f"{output_dir}/numbers").superseded()
    assert spark.read.parquet(superseded_path).count() == 3
    assert save_table(
        spark.range(1).toDF("renamed"), "numbers", output_dir, "Third"
    ).columns == ["renamed"]


def test_failed_write_preserves_current_table_version(spark, tmp_path):
    save_table(spark.range(3), "survivor", str(tmp_path), "Good")
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        save_table(failing_df, "survivor", str(tmp_path), "Bad")
    assert spark.table("survivor").count() == 3
    assert (
        spark.read.parquet(
            VersionedFolder(spark, f"{tmp_path}/survivor").current()
        ).count()
        == 3
    )


def test_table_with_expired_files_can_be_replaced(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE expired (id bigint) USING parquet LOCATION '{tmp_path}/gone'"
    )
    assert (
        save_table(spark.range(2), "expired", str(tmp_path), "Back again").count() == 2
    )


def test_rejects_overwriting_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="managed table"):
        save_table(spark.range(1), "someone_elses", str(tmp_path), "Mine")


def test_second_concurrent_commit_fails(spark, tmp_path):
    slow_writer = VersionedFolder(spark, str(tmp_path))
    fast_writer = VersionedFolder(spark, str(tmp_path))
    fast_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        slow_writer.commit()


def test_clustering_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, 1, 30).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        partition_sizes = (
            cluster(skewed_df, ["key"]).groupBy(spark_partition_id()).count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < 3_000


def test_latest_commit_is_current_after_earlier_commits_expire(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    for version in (2, 3):
        (tmp_path / "commits" / f"{version:08d}.json").write_text(
            f'{{"in_use": ["data/{version}"]}}'
        )
    assert VersionedFolder(spark, str(tmp_path)).current().endswith("data/3")


def test_table_location_defaults_to_warehouse_dir(spark):
    with scratch_scope():
        table = save_table(spark.range(1), "lasting", None, "Outlives the scope")
    assert local_path(table.inputFiles()[0]).is_relative_to(
        local_path(spark.conf.get("spark.sql.warehouse.dir"))
    )
    assert table.count() == 1


def test_scratch_root_defaults_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=context
    )
    assert get_scratch_root(session).startswith("/warehouse/")


def test_retained_result_is_promoted_to_enclosing_scope(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            scratch_file = local_path(
                retain(Saved(spark.range(1))).rows.inputFiles()[0]
            )
        assert scratch_file.exists()
    assert not scratch_file.exists()


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (2**20, "SortMergeJoin")]
)
def test_broadcast_depends_on_byte_size_not_row_count(spark, length, join):
    right_side = Saved(
        spark.range(20).selectExpr(
            "id", f"array(struct(repeat('x', {length}) AS text)) AS nested"
        )
    )
    assert join in physical_plan(
        spark.range(9).join(right_side.broadcast_if_small(), "id")
    )


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    with pytest.raises(FileExistsError), exporting(spark, str(tmp_path), "mine"):
        pass


def test_batch_is_appended_atomically_and_exactly_once(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(0, 8, 1, 2).selectExpr(
                "if(id = 7, raise_error('stopped'), id) AS id"
            ),
            0,
        )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append_once(spark.range(1), batch_id)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5), 1)
    assert_same_rows(table.read(), [(0, 0), (0, 1)])
