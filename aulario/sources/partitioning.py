"""Partitioning and bucketing for stored tables."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, xxhash64

from aulario.editions import Edition
from aulario.functions.corrections import is_pruned_sql

# A table gets one shard per core of the cluster that first writes it, clamped to these bounds.
MIN_SHARDS = 16
MAX_SHARDS = 4096

# A task that writes to fewer partitions than this keeps a file open for each.
MAX_OPEN_FILES = 64
MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def create_partitioned_writer(
    rows: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Create a partitioned writer that uses concurrent output files to avoid a sort.

    By default Spark sorts each task's uncompressed rows by partition, which takes gigabytes for a
    single Parquet split. Sets the session's writer limit to ``MAX_OPEN_FILES`` if it is unset.
    """
    if (
        partition_columns
        and rows.sparkSession.conf.get(MAX_OPEN_FILES_CONF_KEY, None) is None
    ):
        rows.sparkSession.conf.set(MAX_OPEN_FILES_CONF_KEY, MAX_OPEN_FILES)
    return rows.write.partitionBy(*partition_columns)


@dataclass(frozen=True)
class Partitioning:
    """Physical layout options for writing a table. Defaults to no partitioning or bucketing.

    Attributes:
        by: Maps each partition column to its SQL expression. Values should have low cardinality
            and never be the empty string, which Spark reads back as null.
        bucket_by: A column to bucket by, so that joins and aggregations on it avoid a shuffle.
            Each bucket is read by one task, so this does not suit a heavily skewed column.
        buckets: The number of buckets.
        bloom_filters: Columns to write Bloom filters for, so that point lookups skip row groups.
    """

    by: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 1
    bloom_filters: Sequence[str] = ()

    def columns(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by name."""
        return {name: expr(sql_expr) for name, sql_expr in self.by.items()}

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition and bucket to avoid small files. Spark splits skewed partitions."""
        shuffle_keys = list(self.columns().values())
        if self.bucket_by:
            shuffle_keys.append(pmod(F.hash(self.bucket_by), self.buckets))
        if not shuffle_keys:
            return rows
        keyed_df = rows.withColumn("_place", xxhash64(*shuffle_keys))
        return keyed_df.hint("rebalance", "_place").drop("_place")

    def write(
        self, rows: DataFrame, folder: str, max_records_per_file: int | None = None
    ) -> None:
        """Write rows to a new directory as Parquet, optionally limiting the records per file."""
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.bloom_filters
        }
        writer = create_partitioned_writer(rows.withColumns(self.columns()), *self.by)
        if max_records_per_file:
            writer.option("maxRecordsPerFile", max_records_per_file)
        writer.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        if not self.bucket_by:
            writer.parquet(folder)
            return
        # Bucketed writes require a named table. Dropping an external table keeps its files.
        temp_table = f"aulario_{uuid.uuid4().hex}"
        writer.bucketBy(self.buckets, self.bucket_by).saveAsTable(
            temp_table, "parquet", path=folder
        )
        rows.sparkSession.sql(f"DROP TABLE {temp_table}")


EDITION_PARTITIONING = Partitioning({"edition": "edition"})


def get_subject_partitioning(editions: Iterable[Edition]) -> Partitioning:
    """Partition adoptions by edition and ordinary-subject flag, so pruning drops a partition."""
    partition_exprs = {"edition": "edition", "ordinary": is_pruned_sql(editions)}
    return Partitioning(partition_exprs, bloom_filters=["isbn"])


def get_school_partitioning(spark: SparkSession) -> Partitioning:
    """Hash-partition by ``school_code``, so updating a few schools rewrites only their shards."""
    return Partitioning({"shard": f"pmod(hash(school_code), {get_shard_count(spark)})"})


def get_shard_count(spark: SparkSession) -> int:
    """Return the number of shards that ``get_school_partitioning`` uses for a new table."""
    return min(max(spark.sparkContext.defaultParallelism, MIN_SHARDS), MAX_SHARDS)
