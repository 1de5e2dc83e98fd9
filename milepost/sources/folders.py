"""Hadoop FileSystem helpers for file operations that the DataFrame API does not support."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# By default a file stream skips any file that is a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# The partition value that Spark writes for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """Lists, creates and moves files. Input and output paths are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(path)
        self.location = self._root.toString().rstrip("/")

    def locate(self, path: str) -> str:
        """Resolve a relative path to its full location, rejecting path traversal (`..`)."""
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of {self.location}")
        return f"{self.location}/{path}"

    def relative_path(self, file_uri: Column) -> Column:
        """Convert an encoded file URI from a Spark scan to a path relative to this folder."""
        uri = self._root.toUri()
        prefix = f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"
        encoded = F.substr(file_uri, F.instr(file_uri, prefix) + len(prefix))
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(file_uri.contains("%"), decoded).otherwise(encoded)

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return len(self._statuses(pattern)) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return matching files and folders in sorted order, including hidden ones that Spark's readers skip."""
        statuses = self._statuses(pattern)
        if not statuses:
            return []
        # Join the paths into one string to fetch the whole listing from the JVM in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path[len(self.location) + 1 :] for path in listing.split("\0"))

    def find(self, parent_pattern: str, name_pattern: str) -> list[str]:
        """Recursively find files and folders matching `name_pattern` under folders matching `parent_pattern`."""
        paths = []
        while self.matches(f"{parent_pattern}/*"):
            paths += self.glob(f"{parent_pattern}/{name_pattern}")
            parent_pattern += "/*"
        return paths

    def partitions(self, table: str, column: str) -> dict[str, str]:
        """Map each value of a table's partition column to its partition folder."""
        prefix = f"{table}/{column}="
        return {
            unquote(path.removeprefix(prefix)): path
            for path in self.glob(f"{escape_glob(prefix)}*")
        }

    def make(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, which is atomic on every file system."""
        self._files.create(self._path(path)).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the target exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(self.locate(target))
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(
                f"could not move {self.locate(source)} to {self.locate(target)}"
            )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._path(name))
        return name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like `make_temporary`, but delete the subfolder when the block exits."""
        name = self.make_temporary(prefix)
        try:
            yield name
        finally:
            self._files.delete(self._path(name), True)
            self._files.cancelDeleteOnExit(self._path(name))

    def _path(self, path: str):
        return self._hadoop_path(self.locate(path))

    def _statuses(self, pattern: str):
        return (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )
