"""Read sources by name from files, catalog tables or DataFrames."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from tripleweave.functions.iri import DEFAULT_NS, Namespace
from tripleweave.functions.text import utc_wall_time
from tripleweave.sources.schemas import SCHEMAS
from tripleweave.storage.files import SharedPath


class MissingColumnsError(ValueError):
    """Raised when required columns or nested fields are missing; ``missing`` lists them per source."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        details = "; ".join(
            f"{source}: {', '.join(fields)}" for source, fields in missing.items()
        )
        super().__init__(f"missing source columns: {details}")


@dataclass(frozen=True)
class Files:
    """A file or directory in any Spark-readable format that supports the source's data types."""

    path: str
    format: str = "parquet"


Location = Files | DataFrame | str


class Sources:
    """A job's input sources, keyed by name.

    A location is a :class:`Files` instance, a DataFrame or a catalog table name. Names with no configured location
    are resolved in the catalog. Jobs load sources with :meth:`read` or :meth:`stream`, which raise if a required
    field is missing; columns that no job requires are optional. ``ns`` is the namespace that all jobs use to
    build IRIs for the entities in these sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, Location] | None = None,
        ns: Namespace = DEFAULT_NS,
    ):
        self.spark, self.ns = spark, ns
        self._locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}
        self._file_schemas: dict[Files, StructType] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        ns: Namespace = DEFAULT_NS,
    ) -> "Sources":
        """Map each source to ``<folder>/<name>.<file_format>``."""
        return cls(
            spark,
            {
                name: Files(f"{folder}/{name}.{file_format}", file_format)
                for name in SCHEMAS
            },
            ns,
        )

    def replace(self, **locations: Location) -> "Sources":
        """Return a copy with the given source locations overridden."""
        updated = Sources(self.spark, self._locations | locations, self.ns)
        updated._file_schemas = self._file_schemas
        return updated

    def in_namespace(self, ns: Namespace) -> "Sources":
        """Return a copy that uses ``ns`` as its IRI namespace."""
        return Sources(self.spark, self._locations, ns)

    def __getitem__(self, name: str) -> DataFrame:
        """Load a source without validation. File sources use the declared schema, pruned to the fields present."""
        if name not in self._opened:
            location = self._locations.get(name, name)
            if isinstance(location, Files) and name in SCHEMAS:
                self._opened[name] = self.spark.read.load(
                    location.path, location.format, self._schema(name)
                )
            else:
                self._opened[name] = _with_utc_times(self._as_stored(name))
        return self._opened[name]

    def read(self, name: str, *fields: str) -> DataFrame:
        """Load a source after validating that it has the given columns and dotted field paths."""
        self.require({name: fields})
        return self[name]

    def is_in_files(self, name: str) -> bool:
        return isinstance(self._locations.get(name), Files)

    def file_bytes(self, name: str) -> int:
        """Return the size of a file source in bytes, or 0 for other source types."""
        return (
            SharedPath(self.spark, self._locations[name].path).size()
            if self.is_in_files(name)
            else 0
        )

    def stream(
        self,
        name: str,
        fields: Iterable[str],
        files_per_batch: int | None = None,
        max_file_age: str | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return a streaming DataFrame."""
        self.require({name: fields})
        location = self._locations.get(name, name)
        if isinstance(location, DataFrame):
            return _with_utc_times(location)
        # Spark's default maxFileAge would skip late files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", max_file_age or "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if isinstance(location, str):
            return _with_utc_times(reader.table(location))
        path = location.path
        if SharedPath(self.spark, path).is_file():
            # File streams require a directory or glob, so turn a single file into a glob that matches only itself.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return reader.load(path, location.format, self._schema(name))

    def require(self, fields: Mapping[str, Iterable[str]]) -> None:
        """Validate each source's dotted field paths, raising :class:`MissingColumnsError` with all missing ones."""
        if len(fields) > 1:
            with ThreadPoolExecutor() as pool:
                schemas = list(pool.map(self._schema, fields))
        else:
            schemas = map(self._schema, fields)
        missing = {
            name: missing_fields
            for name, schema in zip(fields, schemas)
            if (
                missing_fields := sorted(
                    path for path in set(fields[name]) if not _has_field(schema, path)
                )
            )
        }
        if missing:
            raise MissingColumnsError(missing)

    def _schema(self, name: str) -> StructType:
        location = self._locations.get(name, name)
        if not (isinstance(location, Files) and name in SCHEMAS):
            return self[name].schema
        if location not in self._file_schemas:
            declared_schema = StructType.fromDDL(SCHEMAS[name])
            try:
                self._file_schemas[location] = _prune_missing_fields(
                    declared_schema, self._as_stored(name).schema
                )
            except AnalysisException as error:
                # An empty directory has no schema to infer, so fall back to the declared schema.
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                return declared_schema
        return self._file_schemas[location]

    def _as_stored(self, name: str) -> DataFrame:
        location = self._locations.get(name, name)
        if isinstance(location, Files):
            return self.spark.read.load(location.path, location.format)
        return self.spark.table(location) if isinstance(location, str) else location


def open_sources(spark: SparkSession, source: Sources | str | PathLike) -> Sources:
    """Return a :class:`Sources` instance unchanged, or create one from a directory of Parquet sources."""
    return (
        source
        if isinstance(source, Sources)
        else Sources.from_folder(spark, str(source))
    )


def _with_utc_times(df: DataFrame) -> DataFrame:
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return (
        df.withColumns({name: utc_wall_time(name) for name in timestamp_cols})
        if timestamp_cols
        else df
    )


def _prune_missing_fields(declared: DataType, actual: DataType) -> DataType:
    """Drop fields from ``declared`` that are missing in ``actual``, which Spark would otherwise read as nulls."""
    match declared, actual:
        case StructType(), StructType():
            types = {field.name.lower(): field.dataType for field in actual}
            present = [field for field in declared if field.name in types]
            return StructType(
                [
                    StructField(
                        f.name, _prune_missing_fields(f.dataType, types[f.name])
                    )
                    for f in present
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                _prune_missing_fields(declared.elementType, actual.elementType)
            )
        case StructType() | ArrayType(), _:
            return actual
        case _:
            return declared


def _has_field(data_type: DataType, path: str) -> bool:
    for name in path.lower().split("."):
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        if not isinstance(data_type, StructType):
            return False
        data_type = next(
            (field.dataType for field in data_type if field.name.lower() == name), None
        )
    return data_type is not None
