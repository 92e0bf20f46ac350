"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage backend that Spark supports.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from pathlib import PurePosixPath
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Paths allocated by this run that have not been deleted yet.
_made: set[PurePosixPath] = set()


def exact_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark matches the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    is_folder: bool


class FileSystem:
    """Wrapper around the Hadoop file system for a given path.

    Deletes are restricted to paths allocated by ``new_path`` in this run, and their descendants.
    """

    def __init__(self, spark: SparkSession, path: str):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(path).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._store.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List a directory in name order, skipping the markers and checksums that Spark ignores."""
        statuses = (
            self._store.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        all_entries = (
            FileEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )
        return sorted(
            entry for entry in all_entries if not entry.name.startswith((".", "_"))
        )

    def sizes(self, path: str) -> Iterator[tuple[str, int]]:
        """Yield the name and size in bytes of a file, or of each entry in a directory."""
        for status in self._store.listStatus(self._path(path)):
            yield status.getPath().getName(), status.getLen()

    def partitions_under(self, folder: str, depth: int) -> list[str]:
        """List ``name=value`` partition paths at ``depth``, relative to the parent of ``folder``."""
        statuses = (
            self._store.globStatus(self._path(exact_pattern(folder) + "/*=*" * depth))
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth - 1 :])
            for status in statuses
        ]

    def read(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._store.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._store.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def write_at_once(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self.new_path(path.rpartition("/")[0], prefix="_draft-")
        self.write(temp_path, text)
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._store.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def new_path(self, folder: str, prefix: str = "") -> str:
        """Allocate a unique path in a directory and register it as owned by this run."""
        path = f"{folder.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        _made.add(PurePosixPath(self.qualified(path)))
        return path

    def owns(self, path: str) -> bool:
        """Return whether the path or one of its ancestors was allocated by ``new_path``."""
        qualified_path = PurePosixPath(self.qualified(path))
        return not _made.isdisjoint([qualified_path, *qualified_path.parents])

    def remove(self, path: str) -> None:
        """Recursively delete a path owned by this run."""
        owned_path = self._own(path)
        self._store.delete(owned_path, True)
        self._store.cancelDeleteOnExit(owned_path)
        _made.discard(PurePosixPath(self.qualified(path)))

    def remove_at_exit(self, path: str) -> None:
        """Mark a path owned by this run for deletion when the application exits."""
        self._store.deleteOnExit(self._own(path))

    def _own(self, path: str) -> JavaObject:
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        return self._path(path)
