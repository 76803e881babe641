"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files listed by `DataFrame.inputFiles`."""
    return sum(
        Folder(spark, folder).size_of(name)
        for folder, name in (unquote(uri).rsplit("/", 1) for uri in uris)
    )


class Folder:
    """A directory on a Hadoop-compatible file system. Intended for small metadata files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def url(self) -> str:
        """The fully qualified path, including its scheme, so that all processes and libraries resolve it identically."""
        return self._files.makeQualified(self._as_path(self.path)).toString()

    @property
    def arrow_uri(self) -> str:
        """The PyArrow-compatible URI, for tasks that open files directly."""
        return quote(self.url.replace("s3a://", "s3://", 1), safe="/:@")

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size_of(self, name: str) -> int:
        return self._files.getFileStatus(self._child(name)).getLen()

    def names(self, subfolder: str = "") -> list[str]:
        """The sorted names inside this folder or a subfolder; none if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError instead of overwriting an existing file."""
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named directory under `parent`. These are the only directories this module can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._as_path(self.path), True)
