"""Minimal file operations for the sinks, on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration (HDFS, an object store, local files)."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob."""
        statuses = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def child_names(self) -> list[str]:
        children = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file. Raises if the path already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> bool:
        """Rename this path to ``target``. Return False if ``target`` already exists or the rename fails."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)

    def delete(self) -> None:
        self._fs.delete(self._path, True)
