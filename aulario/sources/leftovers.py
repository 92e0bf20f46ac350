"""Clean up orphan files: replaced or deleted data that the warehouse no longer references."""

import re
from collections.abc import Iterator
from pathlib import PurePosixPath

from aulario.sources.filesystem import FileSystem

# Paths that Spark writes under a warehouse's ``data``. Anything else is unmanaged and left alone.
_BATCH_PATH_PATTERN = re.compile(
    r"[^/]+/batch=[^/]+(/\w+=[^/]+)*(/part-\d[^/]*\.parquet)?"
)


def remove_orphan_files(
    fs: FileSystem, data_dir: str, active_partitions: set[str]
) -> list[str]:
    """Delete orphan paths written by this run and return those left by earlier runs."""

    def list_children(path: str) -> list[str]:
        entries = fs.entries(f"{data_dir}/{path}")
        return [str(PurePosixPath(path, entry.name)) for entry in entries]

    def find_managed_paths(path: str) -> list[str]:
        """Return the path if Spark wrote all of its contents, else the subpaths that Spark wrote."""
        if not _BATCH_PATH_PATTERN.fullmatch(path):
            return []
        children = [] if path.endswith(".parquet") else list_children(path)
        managed_paths = [
            subpath for child in children for subpath in find_managed_paths(child)
        ]
        return [path] if managed_paths == children else managed_paths

    tables = {name for name, is_folder in fs.entries(data_dir) if is_folder}
    parent_dirs = tables | {
        str(parent)
        for path in active_partitions
        for parent in PurePosixPath(path).parents
    }
    unreferenced = (
        {path for parent_dir in parent_dirs for path in list_children(parent_dir)}
        - active_partitions
        - parent_dirs
    )
    remaining_orphans = []
    for path in sorted(
        f"{data_dir}/{orphan}"
        for path in unreferenced
        for orphan in find_managed_paths(path)
    ):
        if fs.owns(path):
            fs.remove(path)
        else:
            remaining_orphans.append(path)
    return remaining_orphans


def list_partitions_on_disk(
    fs: FileSystem, table_dir: str, subpath: str = ""
) -> Iterator[str]:
    """Yield a table's partitions that contain Parquet files, including unreferenced ones."""
    entries = fs.entries(f"{table_dir}/{subpath}")
    if subpath and any(entry.name.endswith(".parquet") for entry in entries):
        yield subpath
    for name, is_folder in entries:
        if is_folder and "=" in name:
            yield from list_partitions_on_disk(
                fs, table_dir, str(PurePosixPath(subpath, name))
            )
