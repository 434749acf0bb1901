"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tripleweave.functions.iri import DEFAULT_NS
from tripleweave.operators.frames import constant_table
from tripleweave.operators.mapping import TRIPLE_SCHEMA
from tripleweave.operators.patterns import Literal
from tripleweave.plans.equivalents import equivalent_sql
from tripleweave.sources.schemas import SCHEMAS

BASE_IRI = DEFAULT_NS.base

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, making lists hashable and rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def sql_relation(folder: str, name: str, **filters: str):
    """Return a DuckDB relation for a packaged SQL file over the sources in ``folder``, optionally filtered."""
    connection = duckdb.connect()
    for source in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {source} AS FROM '{folder}/{source}.parquet' WHERE {filters.get(source, 'true')}"
        )
    return connection.sql(equivalent_sql(name))


def sql_rows(folder: str, name: str, **filters: str) -> list[tuple]:
    return sql_relation(folder, name, **filters).fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, name: str) -> None:
    relation = sql_relation(folder, name)
    expected_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in relation.types
    ]
    assert actual_df.dtypes == list(zip(relation.columns, expected_types))
    assert_same_rows(actual_df, relation.fetchall())


def triple(s: str, p: str, o: str | Literal) -> tuple:
    """Build a triple from local names in the default namespace."""
    is_literal = isinstance(o, Literal)
    return (
        DEFAULT_NS.term(s),
        DEFAULT_NS.term(p),
        o.text if is_literal else DEFAULT_NS.term(o),
        not is_literal,
    )


def triple_table(spark: SparkSession, triples: Iterable[tuple]) -> DataFrame:
    return constant_table(spark, [triple(*terms) for terms in triples], TRIPLE_SCHEMA)


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that collects the results of subsequent calls."""
    results, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block neither reads nor modifies them."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def overwrite(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(file, ns=(originals[file][1],) * 2)

    for file, (content, _) in originals.items():
        overwrite(file, bytes(len(content)))
    yield
    for file, (content, _) in originals.items():
        assert file.read_bytes() == bytes(len(content))
        overwrite(file, content)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
