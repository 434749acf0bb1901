"""A versioned output directory whose contents are replaced atomically."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripleweave.storage.files import SharedPath

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has committed to the same output since this run opened it."""


class VersionedFolder:
    """Immutable data directories under ``<root>/data``, tracked by numbered manifests under ``<root>/commits``.

    The latest manifest lists the active directories. A run that stops before committing its manifest has no
    visible effect, and readers of an earlier version can finish reading it. Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        versions = (
            name.removesuffix(".json") for name in self._path("commits").child_names()
        )
        self._version = max(
            (int(version) for version in versions if version.isdigit()), default=0
        )
        manifest = (
            json.loads(self._note(self._version).read_text()) if self._version else {}
        )
        self.in_use: list[str] = manifest.get("in_use", [])
        self.properties: dict[str, str] = manifest.get("properties", {})

    def new_name(self) -> str:
        """Return a unique data directory path for the next version, relative to the root."""
        return f"data/{self._version + 1:08d}-{uuid.uuid4().hex}"

    def commit(self) -> None:
        """Commit the current ``in_use`` and ``properties`` as a new version."""
        staged_manifest = self._path(f"drafts/{uuid.uuid4().hex}.json")
        staged_manifest.create_text(
            json.dumps({"in_use": self.in_use, "properties": self.properties}, indent=1)
        )
        if not staged_manifest.move_to(self._note(self._version + 1)):
            raise ConcurrentWriteError(
                f"{self.root} was changed by another run; run this one again"
            )
        self._version += 1

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new data directory and, if the block succeeds, commit it in place of all previous contents."""
        name = self.new_name()
        yield f"{self.root}/{name}"
        self.in_use = [name]
        self.commit()
        log.info("published %s", self.current())

    def current(self) -> str:
        """Return the data directory committed by the last successful :meth:`replacing` block."""
        if len(self.in_use) != 1:
            raise FileNotFoundError(f"{self.root} holds no single published folder")
        return f"{self.root}/{self.in_use[0]}"

    def superseded(self) -> list[str]:
        """List unreferenced data directories that a retention job may expire once readers of older versions finish.

        Directories newer than the current version are excluded because an active writer may still commit them.
        """
        active_dirs = {name.split("/")[1] for name in self.in_use}
        return [
            f"{self.root}/data/{name}"
            for name in self._path("data").child_names()
            if name not in active_dirs and int(name.partition("-")[0]) <= self._version
        ]

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{relative_path}")

    def _note(self, version: int) -> SharedPath:
        return self._path(f"commits/{version:08d}.json")
