"""Path utilities for Hadoop-compatible file systems."""

import copy
import uuid
from typing import Self
from urllib.parse import unquote

from pyspark.sql import SparkSession


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by ``SharedPath``."""
    return unquote(uri).replace(":///", ":/", 1)


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._new_path(str(path))
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(unqualified_path)

    def __truediv__(self, name: str) -> Self:
        return self._at(self._new_path(self._path, name))

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """List the directory's immediate children, or return an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().toString() for entry in entries)

    def last_match(self, pattern: str) -> Self | None:
        """Return the lexicographically last glob match under this directory, or None."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return self._at(matches[-1].getPath()) if matches else None

    def make_temporary_folder(self) -> None:
        """Create the directory and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of the file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        self.create_bytes(content.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file by renaming a temp file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def _at(self, hadoop_path) -> Self:
        clone = copy.copy(self)
        clone._path = hadoop_path
        return clone
