"""Folder operations on any Hadoop-compatible filesystem."""

import uuid
from bisect import bisect_left
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_filesystem(root: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path that Python tasks use to access a `Folder.root`.

    Supports shared mounts, HDFS and object stores.
    """
    return FileSystem.from_uri(quote(root, safe="/:@").replace("s3a://", "s3://", 1))


class Folder:
    """A folder that may not exist yet. Paths passed to its methods are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def entries(self, name: str, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob in a subfolder, or [] if it does not exist."""
        if not self.exists(name):
            return []
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        statuses = self._fs.listStatus(self._resolve(name), glob_filter)
        return sorted(status.getPath().getName() for status in statuses)

    def last_number(self, name: str) -> int:
        """Return the highest sequence number in a subfolder, or 0 if there is none.

        Uses exponential search to avoid a listing, so entries must be consecutive from 1.
        """

        def is_missing(number: int) -> bool:
            return not self.exists(f"{name}/{number}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, source: str, name: str) -> None:
        """Commit a staged file or folder to its final path with a single rename."""
        if self.exists(name) or not self._fs.rename(
            self._resolve(source), self._resolve(name)
        ):
            raise OSError(
                f"could not publish {self.path(name)}; is a second job writing there?"
            )

    def move_once(self, source: str, name: str) -> None:
        """Idempotently move `source`; do nothing if it is missing or `name` already exists."""
        if self.exists(source) and not self.exists(name):
            self._fs.mkdirs(self._resolve(name).getParent())
            self.publish(source, name)

    def add_note(self, log_dir: str, text: str) -> int:
        """Append a short entry to `log_dir` and return its 1-based sequence number."""
        number = self.last_number(log_dir) + 1
        staging_path = f"{log_dir}/_{uuid.uuid4().hex}"
        self.write(staging_path, text.encode())
        self.publish(staging_path, f"{log_dir}/{number}")
        return number

    def last_note(self, log_dir: str) -> str | None:
        """Return the latest entry in `log_dir`, or None if there are no entries."""
        number = self.last_number(log_dir)
        return self.read(f"{log_dir}/{number}").decode() if number else None

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
