"""An append-only Parquet table of numbered batches, each committed atomically and at most once."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripleweave.operators.frames import constant_table
from tripleweave.storage.files import SharedPath
from tripleweave.storage.versions import ConcurrentWriteError


class BatchTable:
    """A plain Parquet table partitioned by ``batch``. Batches are immutable; readers merge them at read time."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark, self.folder = spark, folder
        self._schema = f"{schema if isinstance(schema, str) else schema.toNullable().toDDL()}, batch bigint"

    def batches(self) -> list[int]:
        names = SharedPath(self.spark, self.folder).child_names()
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def read(self) -> DataFrame:
        if not self.batches():
            return constant_table(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(self.folder)

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` to a staging directory and rename it into place. Raises if ``batch_id`` already exists."""
        staging_dir = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        if not SharedPath(self.spark, staging_dir).move_to(self._path(batch_id)):
            raise ConcurrentWriteError(
                f"{self.folder} was changed by another run; run this one again"
            )

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Idempotent ``foreachBatch`` sink. A replayed batch is not rewritten, but still runs to update state."""
        if self._path(batch_id).exists():
            df.write.format("noop").mode("append").save()
        else:
            self.append(df, batch_id)

    def _path(self, batch_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/batch={batch_id}")
