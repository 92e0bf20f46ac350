"""Named, partitioned Parquet tables in one folder, with atomic commits.

Spark writes every batch of rows to new partitions of its table, such as

    data/adoptions/batch=<id>/edition=202425/ordinary=false/

and a numbered manifest under ``versions/`` lists the active partitions. A transaction commits when
its manifest appears, so a failed job leaves every table unchanged, and readers see the previous
version until the new one is complete. A warehouse supports only one writing job at a time.
"""

import copy
import json
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from aulario.operators.spreading import run_concurrently
from aulario.sources.catalog import get_database_name, register_table, use_database
from aulario.sources.filesystem import FileSystem, exact_pattern
from aulario.sources.leftovers import remove_orphan_files
from aulario.sources.partitioning import Partitioning, create_partitioned_writer
from aulario.sources.scratch import ScratchFolder

# Number of open transactions in this application, per database.
_open_transactions: Counter[str] = Counter()


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


class WarehouseVersion:
    """A view of the warehouse tables as described by one manifest."""

    def __init__(self, spark: SparkSession, data_folder: str, description: dict):
        self.description = description
        self._spark = spark
        self._data_folder = data_folder
        self._files = FileSystem(spark, data_folder)
        self._tables = description["tables"]

    @property
    def properties(self) -> dict[str, int | str]:
        """Metadata committed together with the data, such as a stream's last batch ID."""
        return self.description["properties"]

    def folder(self, table: str) -> str:
        """Return the table's root folder, which holds both active and inactive partitions."""
        return f"{self._data_folder}/{table}"

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._tables[table]["schema"])

    def partitioning(self, table: str) -> Partitioning:
        """Return the table's partitioning spec."""
        return Partitioning(**self._tables[table]["partitioning"])

    def partitions(self, table: str) -> list[str]:
        """Return the active partition paths, relative to the table's folder."""
        return self._tables[table]["partitions"]

    def scan(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or the given partitions, including the partition columns for pruning."""
        schema = self.schema(table)
        folder = self.folder(table)
        selected_partitions = (
            self.partitions(table) if partitions is None else partitions
        )
        if not selected_partitions:
            # Calling to(schema) on a zero-column DataFrame adds the schema's columns.
            empty_df = self._spark.range(1).select().to(schema).filter("false")
            return empty_df.withColumns(self.partitioning(table).columns())
        reader = self._spark.read.options(
            basePath=folder, pathGlobFilter="part-*.parquet"
        )
        reader.schema(schema.add("batch", "string"))
        return reader.parquet(
            *(exact_pattern(f"{folder}/{path}") for path in selected_partitions)
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or the given partitions, selecting only the columns in its schema."""
        return self.scan(table, partitions).select(self.schema(table).names)


class Change(WarehouseVersion):
    """An uncommitted version of the tables, not yet visible to other readers."""

    def create(
        self,
        table: str,
        schema: StructType,
        partitioning: Partitioning = Partitioning(),
        exist_ok: bool = False,
    ) -> None:
        """Create an empty table."""
        if table in self._tables and not exist_ok:
            raise TableExistsError(
                f"table {table} already exists in {self._data_folder}"
            )
        if "batch" in schema.names:
            raise ValueError(
                "the column batch is added to every table, and cannot be its own"
            )
        schema_json = schema.toNullable().jsonValue()
        partition_spec = asdict(partitioning)
        table_metadata = {
            "schema": schema_json,
            "partitioning": partition_spec,
            "partitions": [],
        }
        self._tables.setdefault(table, table_metadata)

    def append(
        self, table: str, df: DataFrame, rows_per_file: int | None = None
    ) -> DataFrame:
        """Append rows without deduplicating and return them as read back from storage."""
        batch_path = self._new_batch(table)
        self.partitioning(table).write(
            self._fitted(table, df), batch_path, rows_per_file
        )
        return self.read(table, self._add_batch(table, batch_path))

    def route(self, df: DataFrame, target_table: Column) -> dict[str, list[str]]:
        """Append each row to the table named by ``target_table``, evaluating ``df`` only once.

        Returns the new partitions of each table that received rows.
        """
        fs, new_partitions = self._files, {}
        staging_dir = fs.new_path(self._data_folder, prefix="_draft-")
        try:
            create_partitioned_writer(
                df.withColumn("table", target_table), "table"
            ).parquet(staging_dir)
            for entry in fs.entries(staging_dir):
                table, staged_path = (
                    entry.name.removeprefix("table="),
                    f"{staging_dir}/{entry.name}",
                )
                reader = self._spark.read.schema(self._fitted(table, df).schema)
                batch_path, partitioning = self._new_batch(table), self.partitioning(
                    table
                )
                if partitioning.by or partitioning.bucket_by:
                    partitioning.write(
                        reader.parquet(exact_pattern(staged_path)), batch_path
                    )
                else:
                    fs.make_folder(self.folder(table))
                    fs.rename(staged_path, batch_path)
                new_partitions[table] = self._add_batch(table, batch_path)
        finally:
            fs.remove(staging_dir)
        return new_partitions

    def drop(self, table: str, partitions: Collection[str] | None = None) -> None:
        """Drop the given partitions (default: all). Their files remain until cleanup."""
        active = set(self.partitions(table))
        self.partitions(table)[:] = (
            [] if partitions is None else sorted(active - set(partitions))
        )

    def replace(
        self, table: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from the table's current contents."""
        self.drop(table)
        if partitioning is not None:
            self._tables[table]["partitioning"] = asdict(partitioning)
        return self.append(table, df)

    def _new_batch(self, table: str) -> str:
        return self._files.new_path(self.folder(table), prefix="batch=")

    def _add_batch(self, table: str, batch_path: str) -> list[str]:
        new_partitions = self._files.partitions_under(
            batch_path, len(self.partitioning(table).by)
        )
        self.partitions(table).extend(new_partitions)
        return new_partitions

    def _fitted(self, table: str, df: DataFrame) -> DataFrame:
        expected = [
            (field.name, field.dataType.simpleString()) for field in self.schema(table)
        ]
        if missing := set(expected).difference(df.dtypes):
            raise ValueError(
                f"rows for table {table} lack the columns {sorted(missing)}"
            )
        return df.select([name for name, _ in expected])


class Warehouse:
    """Versioned tables stored in ``folder``, or in a scratch folder if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or ScratchFolder(spark).path).rstrip("/")
        self.database = get_database_name(spark, self.folder)
        self._versions = f"{self.folder}/versions"
        self._files = FileSystem(spark, self.folder)
        self._description = {"version": 0, "tables": {}, "properties": {}}
        if manifests := self._files.entries(self._versions):
            latest_path = f"{self._versions}/{manifests[-1].name}"
            self._description = json.loads(self._files.read(latest_path))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest()["version"]

    @property
    def tables(self) -> list[str]:
        """The names of the tables."""
        return list(self._latest()["tables"])

    @property
    def properties(self) -> dict[str, int | str]:
        """Metadata that jobs have stored with their commits."""
        return dict(self._latest()["properties"])

    def current(self) -> WarehouseVersion:
        """Return a point-in-time view of the tables, isolated from later commits."""
        version = WarehouseVersion(
            self.spark, f"{self.folder}/data", copy.deepcopy(self._latest())
        )
        for table in version.description["tables"]:
            insert_path = f"{version.folder(table)}/batch={_get_default_batch(version)}"
            depth = len(version.partitioning(table).by)
            version.partitions(table).extend(
                self._files.partitions_under(insert_path, depth)
            )
        return version

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        return self.current().read(table)

    def save(
        self, table: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Create or overwrite a table with ``df`` and return the stored rows."""
        with self.change() as txn:
            txn.create(table, df.schema, exist_ok=True)
            return txn.replace(table, df, partitioning)

    def save_if_absent(
        self, table: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Save ``df`` as a table unless the table already exists."""
        if table not in self.tables:
            self.save(table, df, partitioning)

    def register(self) -> None:
        """Register the tables in the Spark catalog under ``database`` and switch to that database.

        Catalog entries are refreshed after every commit by this application. Native Spark inserts
        also work, but are durable only if they leave ``batch`` at its default or target an
        existing partition.
        """
        use_database(self.spark, self.folder)
        self._declare_tables()

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a multi-table transaction that commits atomically unless the block raises."""
        base_manifest = self.current().description
        txn = Change(self.spark, f"{self.folder}/data", copy.deepcopy(base_manifest))
        _open_transactions[self.database] += 1
        try:
            yield txn
        finally:
            _open_transactions[self.database] -= 1
        if txn.description != base_manifest:
            manifest = txn.description | {"version": base_manifest["version"] + 1}
            self._files.write_at_once(
                self._version_file(manifest["version"]), json.dumps(manifest)
            )
            if self.spark.catalog.databaseExists(self.database):
                self._declare_tables()

    def free_space(self) -> list[str]:
        """Delete files written by this application run that no table references any more.

        Orphan files from earlier runs are never deleted, since they may still have active readers.
        Their paths are returned for the folder's owner to handle. Files not written by a warehouse
        are neither deleted nor returned.
        """
        if _open_transactions[self.database]:
            raise RuntimeError("space cannot be freed while a change is being written")
        version = self.current()
        active_paths = {
            f"{table}/{path}"
            for table in self.tables
            for path in version.partitions(table)
        }
        return remove_orphan_files(self._files, f"{self.folder}/data", active_paths)

    def _declare_tables(self) -> None:
        version = self.current()

        def register_in_catalog(table: str) -> None:
            register_table(
                self.spark,
                f"{self.database}.{table}",
                self._files.qualified(version.folder(table)),
                version.scan(table, []).schema.toNullable(),
                version.partitioning(table),
                version.partitions(table),
                _get_default_batch(version),
            )

        run_concurrently(self.spark, register_in_catalog, self.tables)

    def _version_file(self, version: int) -> str:
        return f"{self._versions}/{version:010d}.json"

    def _latest(self) -> dict:
        while self._files.exists(
            next_path := self._version_file(self._description["version"] + 1)
        ):
            self._description = json.loads(self._files.read(next_path))
        return self._description


def _get_default_batch(version: WarehouseVersion) -> str:
    """Return the default ``batch`` value for catalog inserts until the next commit."""
    return f"after-{version.description['version']}"
