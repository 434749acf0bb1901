"""Materialize intermediate results in the shared checkpoint directory.

Checkpointing a result truncates its lineage and protects it from executor loss. Parquet also gives
Spark accurate size statistics, which it uses to decide whether to broadcast in downstream joins.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripleweave.storage.files import SharedPath

BROADCAST_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session may leave it unset and use its warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/tripleweave-scratch"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tripleweave-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


_scope: ContextVar[set["Saved"] | None] = ContextVar("scratch_scope", default=None)


class Saved:
    """A DataFrame checkpointed to a new scratch directory, with metrics observed during the write.

    ``rows`` reads the checkpoint, ``count`` is its row count, ``bytes`` is its estimated in-memory size, and
    ``metrics`` holds the result of each aggregate passed by keyword. In iterative jobs, pass the previous
    checkpoint as ``replaces`` to release it once this write succeeds.
    """

    def __init__(
        self, df: DataFrame, replaces: "Saved | None" = None, **metrics: Column
    ):
        spark = df.sparkSession
        observation = Observation()
        path = new_scratch_path(spark)
        self._own_folder = SharedPath(spark, path)
        self.belong_to(_scope.get())

        aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
        size_expr = expr(
            f"coalesce(sum({_build_size_estimate_sql('', df.schema)}), 0) AS _bytes"
        )
        with _eager_shuffle_cleanup(spark):
            df.observe(
                observation, expr("count(*) AS _count"), size_expr, *aggregates
            ).write.parquet(path)
        self.metrics = dict(observation.get)
        self.count: int = self.metrics.pop("_count")
        self.bytes: int = self.metrics.pop("_bytes")
        self.rows = spark.read.schema(df.schema).parquet(path)
        if replaces:
            replaces.release()

    def is_small(self, max_bytes: int | None = None) -> bool:
        """Return whether the estimated in-memory size is at most ``max_bytes`` (default ``BROADCAST_BYTES``)."""
        return self.bytes <= (BROADCAST_BYTES if max_bytes is None else max_bytes)

    def broadcast_if_small(self, max_bytes: int | None = None) -> DataFrame:
        """Return ``rows`` with a broadcast join hint if :meth:`is_small`, or a sort-merge hint otherwise.

        Use this on the smaller side of a join. Either hint stops Spark from broadcasting the other side,
        whose size it may underestimate when that side is exploded from compact files.
        """
        return self.rows.hint("broadcast" if self.is_small(max_bytes) else "merge")

    def belong_to(self, scope: set["Saved"] | None) -> None:
        """Register this checkpoint to be released when ``scope`` exits."""
        self._unreleased = scope
        if scope is not None:
            scope.add(self)

    def release(self) -> None:
        """Delete this checkpoint's directory; ``rows`` cannot be read afterwards."""
        self._own_folder.delete()
        if self._unreleased is not None:
            self._unreleased.discard(self)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for plans that reuse it or need accurate size statistics."""
    return Saved(df).rows


@contextmanager
def scratch_scope() -> Iterator[Callable[[Saved], Saved]]:
    """Release all checkpoints created inside the block on exit.

    A job's lazy result may depend on its checkpoints, so write or collect it inside the block too. Yields a
    function that excludes a checkpoint from cleanup and transfers it to the parent scope, if any.
    """
    parent_scope, scope = _scope.get(), set()

    def retain(checkpoint: Saved) -> Saved:
        scope.discard(checkpoint)
        checkpoint.belong_to(parent_scope)
        return checkpoint

    token = _scope.set(scope)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for checkpoint in list(scope):
            checkpoint.release()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def _build_size_estimate_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates the in-memory size of ``value`` in bytes; an empty string means the whole row."""
    if isinstance(data_type, StructType):
        prefix = f"{value}." if value else ""
        field_sizes = (
            _build_size_estimate_sql(
                f"{prefix}`{field.name.replace('`', '``')}`", field.dataType
            )
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _build_size_estimate_sql("element", data_type.elementType)
        if element_size.isdigit():
            return f"coalesce(16 + {element_size}L * array_size({value}), 8)"
        return f"coalesce(aggregate({value}, 16L, (total, element) -> total + {element_size}), 8)"
    return (
        f"coalesce(8 + octet_length({value}), 8)"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )
