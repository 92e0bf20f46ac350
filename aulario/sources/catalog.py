"""Register a folder of Parquet tables as a database in the Spark catalog.

The tables are external, so creating or dropping one never copies or deletes data. The in-memory
session catalog is sufficient. With a metastore, the database also persists across applications.
"""

import hashlib
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aulario.functions.text import sql_string
from aulario.sources.filesystem import FileSystem
from aulario.sources.partitioning import Partitioning

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_database_name(spark: SparkSession, folder: str) -> str:
    """Derive a database name from the folder's qualified path, so equivalent paths share a name."""
    qualified_path = FileSystem(spark, folder).qualified(folder)
    return f"aulario_{hashlib.sha256(qualified_path.encode()).hexdigest()[:12]}"


def use_database(spark: SparkSession, folder: str) -> str:
    """Create the folder's database if needed, set it as current and return its name."""
    database = get_database_name(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {sql_string(folder)}")
    spark.catalog.setCurrentDatabase(database)
    return database


def register_table(
    spark: SparkSession,
    table_name: str,
    folder: str,
    schema: StructType,
    partitioning: Partitioning,
    partitions: Sequence[str],
    default_batch: str,
) -> None:
    """Create or replace an external table over the given partitions of a folder.

    The first partition column is ``batch``.
    """
    # Build under a staging name so that readers never see the table without its partitions.
    staging_table = f"{table_name}_{uuid.uuid4().hex}"
    column = partitioning.bucket_by
    spark.sql(
        f"CREATE TABLE {staging_table} ({schema.toDDL()}, batch STRING DEFAULT '{default_batch}')"
        f" USING parquet PARTITIONED BY ({', '.join(['batch', *partitioning.by])})"
        + (
            f" CLUSTERED BY ({column}) INTO {partitioning.buckets} BUCKETS"
            if column
            else ""
        )
        + f" OPTIONS (pathGlobFilter 'part-*.parquet') LOCATION {sql_string(folder)}"
    )
    if partitions:
        spark.sql(
            f"ALTER TABLE {staging_table} ADD {' '.join(map(_partition_clause, partitions))}"
        )
        # Without size statistics, Spark assumes any partitioned table is too large to broadcast.
        spark.sql(f"ANALYZE TABLE {staging_table} COMPUTE STATISTICS NOSCAN")
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table_name}")


def _partition_clause(partition: str) -> str:
    assignments = (
        f"{name} = {'NULL' if value == _NULL_PARTITION else sql_string(unquote(value))}"
        for name, value in (segment.split("=") for segment in partition.split("/"))
    )
    return f"PARTITION ({', '.join(assignments)})"
