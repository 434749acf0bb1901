import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.platforms import generate_edge_case_sources, write_sources
from tripleweave.session import build_session
from tripleweave.storage.batches import BatchTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_sources(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the realistic and edge-case source directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that injects and expects a failure just before or after the nth batch commit."""

    @contextmanager
    def inject_failure(commit_number: int, after_committing: bool = False):
        commit_counter = count(1)
        original_append = BatchTable.append

        def failing_append(*args, **kwargs):
            should_fail = next(commit_counter) == commit_number
            if after_committing or not should_fail:
                original_append(*args, **kwargs)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(BatchTable, "append", failing_append)
            yield

    return inject_failure
