"""File system operations for tables, using the Hadoop FileSystem API to support any compatible storage."""

import posixpath
from dataclasses import dataclass, replace
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

SPARK_ERRORS = (PySparkException, Py4JJavaError)

_UNREADABLE_FILE_MARKERS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "ChecksumException",
)


@dataclass(frozen=True)
class Folder:
    """A directory in cluster storage. File system errors propagate and are never treated as a missing path."""

    path: str
    _store: JavaObject
    _hadoop_path: JavaClass

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        fs = hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(path.rstrip("/"), fs, hadoop_path)

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=posixpath.join(self.path, name))

    @property
    def parent(self) -> Self:
        return replace(self, path=posixpath.dirname(self.path))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its own directory."""
        return self._store.makeQualified(self._location()).toString()

    def exists(self) -> bool:
        return self._store.exists(self._location())

    def is_file(self) -> bool:
        return self._store.getFileStatus(self._location()).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._location())
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._store.getContentSummary(self._location()).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._store.mkdirs(self._location()):
            raise OSError(f"Could not create {self.path}")

    def move_to(self, target: Self) -> None:
        """Move the directory with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._store.mkdirs(target._location().getParent())
        if not self._store.rename(self._location(), target._location()):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._store.delete(self._location(), True)

    def _location(self) -> JavaObject:
        return self._hadoop_path(self.path)


def is_unreadable_file_error(error: Exception) -> bool:
    """Return whether the error was caused by a corrupt file or one with mismatched types."""
    return any(marker in str(error) for marker in _UNREADABLE_FILE_MARKERS)
